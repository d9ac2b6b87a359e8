"""URL filtering with allow/block rules, falling back to host scores from the link graph.

Trust is personalized PageRank seeded from the trusted hosts. Distrust is the same computation seeded
from the blocked hosts on the reversed graph, so it propagates to hosts that link to them. The module
is implemented entirely with DataFrame expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import short_lived_shuffles
from fleetgauge.operators.joins import (
    is_heavy_key,
    split_skew_join,
    lookup_join,
    union_by_name,
)
from fleetgauge.sources.scratch import checkpoint, stored_copy


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings. Each seed contributes a score of 1, regardless of graph size."""

    damping: float = 0.85  # fraction of a host's score propagated to its neighbors
    most_steps: int = 20
    tolerance: float = (
        1e-6  # stop early once the total score left to propagate is at or below this
    )
    least_distrust: float = (
        0.01  # minimum distrust to block a host; distrust must also exceed trust
    )


# Keywords that mark a host as a blocked seed when they match a dot- or hyphen-delimited hostname token.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "warez",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify every row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    The longest matching rule applies, and block rules take precedence on ties. Unmatched pages are
    classified by their host's scores. A host is a trusted seed if rules allow most of its pages.
    Otherwise it is a blocked seed if rules block most of its pages or its name contains a suspect
    word. Hosts that appear only as link targets are seeded by the rule for their root path.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``. A URL that
    is null or lacks ``://`` gets an empty host and path, is excluded from the graph, and is allowed.
    Null HTML has no links, and long HTML is not truncated. Duplicate rows are preserved, and other
    columns are ignored. Empty input produces empty output.
    """
    spark = pages.sparkSession
    parsed_pages = pages.select(
        "page_id",
        _fold_case(_url_part(1)).alias("host"),
        _url_part(2).alias("path"),
        "html",
    )
    page_rules = parsed_pages.select(
        "page_id",
        "host",
        "path",
        _longest_matching_rule(rules, F.col("path")).alias("fit"),
    )
    with short_lived_shuffles(spark), stored_copy(
        spark, _extract_host_links(parsed_pages)
    ) as links:
        scores = propagate_trust(
            links, _select_seed_hosts(page_rules, links, rules, suspect_words), config
        )
        scored_pages = lookup_join(
            page_rules, scores, ["host"], "left", row_weight=2
        ).fillna(0.0, ["trust", "distrust"])
    is_distrusted = (F.col("distrust") >= config.least_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "fit.verdict", F.when(is_distrusted, "block").otherwise("allow")
    )
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return checkpointed ``trust`` and ``distrust`` scores for every ``host`` with a nonzero score.

    ``links`` contains distinct (``source``, ``target``) pairs and is read on every iteration, so
    materialize it first. ``seeds`` contains ``host`` and ``is_trusted``. A host's propagated score is
    split evenly across its outgoing edges; dangling hosts propagate nothing.
    """
    # Compute both PageRanks together over two copies of the graph, with edges reversed for distrust.
    edges = links.selectExpr(
        "stack(2, source, target, true, target, source, false) as (host, onward, is_trusted)"
    )
    keys = ["host", "is_trusted"]
    initial_scores = seeds.select(*keys, F.lit(1 - config.damping).alias("arrived"))
    state = _accumulate_scores(
        edges.groupBy(*keys).agg(
            F.count("*").alias("degree"), F.lit(0.0).alias("score")
        ),
        initial_scores,
    )
    is_hub = is_heavy_key(state, "host", "degree")

    for _ in range(config.most_steps):
        active_hosts = state.filter("arrived > 0 and degree > 0")
        (residual,) = active_hosts.selectExpr("coalesce(sum(arrived), 0)").first()
        if residual <= config.tolerance:
            break
        per_edge_scores = active_hosts.select(
            *keys,
            (config.damping * F.col("arrived") / F.col("degree")).alias("arrived"),
        )
        contributions = split_skew_join(
            edges, per_edge_scores, keys, is_hub
        ).selectExpr("onward as host", "is_trusted", "arrived")
        state = _accumulate_scores(state.drop("arrived"), contributions)

    agg_exprs = [
        F.expr("sum(if(is_trusted, score, 0)) as trust"),
        F.expr("sum(if(is_trusted, 0, score)) as distrust"),
    ]
    return checkpoint(state.filter("score > 0").groupBy("host").agg(*agg_exprs))


def _accumulate_scores(state: DataFrame, contributions: DataFrame) -> DataFrame:
    """Add incoming contributions to each host's score."""
    grouped = (
        union_by_name([state, contributions]).fillna(0).groupBy("host", "is_trusted")
    )
    agg_exprs = [
        "sum(degree) as degree",
        "sum(score + arrived) as score",
        "sum(arrived) as arrived",
    ]
    return checkpoint(grouped.agg(*map(F.expr, agg_exprs)))


def _extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct cross-host links. Relative links point to the same host and are ignored."""
    linked_hosts = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
    )
    links = pages.filter("host != ''").select(
        F.col("host").alias("source"), F.explode(linked_hosts).alias("target")
    )
    return (
        links.withColumn("target", _fold_case(F.col("target")))
        .filter("source != target")
        .distinct()
    )


def _select_seed_hosts(
    page_rules: DataFrame,
    links: DataFrame,
    rules: Sequence[UrlRule],
    suspect_words: Sequence[str],
) -> DataFrame:
    crawled_pages = page_rules.filter("host != ''").select(
        "host", "fit.verdict", F.lit(True).alias("is_page")
    )
    host_stats = (
        union_by_name([crawled_pages, links.selectExpr("target as host")])
        .groupBy("host")
        .agg(
            F.count("is_page").alias("pages"),
            F.expr("count_if(verdict = 'allow') as allowed"),
            F.expr("count_if(verdict = 'block') as blocked"),
        )
    )
    rule_verdict = (
        F.when(
            F.col("pages") == 0, _longest_matching_rule(rules, F.lit("/"))["verdict"]
        )
        .when(2 * F.col("allowed") > F.col("pages"), "allow")
        .when(2 * F.col("blocked") > F.col("pages"), "block")
    )
    suspect_array = F.array(*map(F.lit, suspect_words)).cast("array<string>")
    verdict = F.coalesce(
        rule_verdict,
        F.when(F.arrays_overlap(F.split("host", "[.-]"), suspect_array), "block"),
    )
    return host_stats.select("host", (verdict == "allow").alias("is_trusted")).dropna()


def _longest_matching_rule(rules: Sequence[UrlRule], path: Column) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest rule matching ``host`` and ``path``, or null."""
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            reverse=True,
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _url_part(group_index: int) -> Column:
    return F.coalesce(
        F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group_index), F.lit("")
    )


def _fold_case(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
