"""Incremental credential scanning across all file versions, scanning each distinct content only once.

A version's content is addressed by its SHA-256, its *blob*. A ledger records the findings for each
(blob, rule version) pair, so a run scans only the pairs missing from the ledger: new content against
all rules, and existing content against new or edited rules. The ledger stores offsets, never secrets.
Everything here is a DataFrame expression.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.llm.corpus import short_lived_shuffles, text_or_empty
from fleetgauge.operators.joins import is_broadcastable, salted_join
from fleetgauge.sources.journal import AppendOnlyTable
from fleetgauge.sources.scratch import checkpoint, new_scratch_path, stored_copy


class SecretRule(NamedTuple):
    """A secret detection rule. Matches are leftmost and non-overlapping, then filtered by minimum length."""

    kind: str
    pattern: str  # a Java regular expression that never matches the empty string
    group: int = (
        0  # the capture group holding the secret, which must end where the match ends
    )
    least_length: int = 1
    whole_match: bool = (
        False  # whether the span covers the full match rather than just the secret
    )

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule does."""
        return (
            f"{self.kind}-{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


# Values assigned to a secret-like name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus PEM private keys, tokens with a well-known prefix, JSON web tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule(
        "vendor_token", r"(?:gh[pousr]_|xox[abprs]-|AIza|sk_live_)[A-Za-z0-9_-]{20,}"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1),
)

# Reports cover the whole assignment, including the variable name. Redaction leaves that name readable.
REPORT_RULES = tuple(rule._replace(whole_match=rule.kind == "assign") for rule in RULES)

# Span offsets are zero-based and end-exclusive, given in both code points and UTF-8 bytes.
_SPANS_SCHEMA = (
    "array<struct<start: long, end: long, start_byte: long, end_byte: long>>"
)
_MATCHED_TEXTS_SCHEMA = "array<struct<before: string, whole: string, secret: string>>"
_MATCHES_SCHEMA = (
    "array<struct<passed: int, passed_bytes: int, length: int, bytes: int>>"
)


def scan_versions(
    versions: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Find secrets in the ``text`` of every row, where each row is one version of one path.

    Returns the ``keys`` that identify the version, its ``blob``, and its ``spans`` (``kind``, ``start``,
    ``end``, ``start_byte``, ``end_byte``) sorted by start, then by rule order. A null text is treated as
    empty and long texts are not truncated. Null keys and duplicate rows are preserved, empty input gives
    empty output, and other columns are ignored.

    The ledger in ``ledger_dir`` is append-only, with one complete (blob, rule version) result per row, so
    rerunning resumes an interrupted scan. By default a new ledger is created in shared scratch space.
    """
    spark = versions.sparkSession
    schema = StructType.fromDDL(
        f"blob string, rule_version string, spans {_SPANS_SCHEMA}"
    )
    ledger = AppendOnlyTable(
        spark, ledger_dir or new_scratch_path(spark, "secret-ledger"), schema
    )
    blob = F.sha2(text_or_empty(), 256).alias("blob")
    with short_lived_shuffles(spark):
        version_blobs_df = checkpoint(versions.select(*keys, blob))
        with stored_copy(
            spark, _find_unscanned_pairs(version_blobs_df, ledger.read(), rules)
        ) as unscanned_df:
            if not unscanned_df.isEmpty():
                ledger.append(
                    _scan_blobs(
                        versions.select(blob, text_or_empty().alias("text")),
                        unscanned_df,
                        rules,
                    )
                )
        findings_df = checkpoint(_aggregate_findings(ledger.read(), rules))
        joined_df = salted_join(version_blobs_df, findings_df, ["blob"], "left")
    return joined_df.withColumn("spans", F.coalesce("spans", F.array()))


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each run of overlapping or adjacent spans with a single mask. Null text stays null."""

    def apply_masks(inputs: Column) -> Column:
        data = inputs["data"]
        starts = inputs["starts"]
        ends = inputs["ends"]

        def build_masked_segment(start: Column, index: Column) -> Column:
            # With starts and ends sorted separately, a gap exists exactly where a start exceeds the previous end.
            prev_end = F.coalesce(F.get(ends, index - 1), F.lit(0))
            prefix = F.substr(data, prev_end + 1, start - prev_end).cast("string")
            return F.when(
                (index == 0) | (start > prev_end), F.concat(prefix, F.lit(mask))
            )

        suffix = F.substr(data, F.element_at(ends, -1) + 1).cast("string")
        return F.concat(
            F.array_join(F.transform(starts, build_masked_segment), ""), suffix
        )

    inputs = F.struct(
        text.cast("binary").alias("data"),
        F.sort_array(spans["start_byte"]).alias("starts"),
        F.sort_array(spans["end_byte"]).alias("ends"),
    )
    return F.when(
        F.size(spans) > 0, F.transform(F.array(inputs), apply_masks)[0]
    ).otherwise(text)


def _find_unscanned_pairs(
    version_blobs_df: DataFrame, ledger_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return blobs not yet scanned by every current rule version, with the missing ``rule_versions``."""
    scanned_df = ledger_df.groupBy("blob").agg(
        F.collect_set("rule_version").alias("seen")
    )
    missing_versions = F.array_except(
        _rule_version_array(rules), F.coalesce("seen", F.array())
    )
    blobs_df = (
        version_blobs_df.select("blob").distinct().join(scanned_df, "blob", "left")
    )
    return blobs_df.select("blob", missing_versions.alias("rule_versions")).filter(
        F.size("rule_versions") > 0
    )


def _scan_blobs(
    contents_df: DataFrame, unscanned_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return a ledger row for each unscanned (blob, rule version) pair, including those with no findings."""
    if is_broadcastable(unscanned_df, row_weight=4):
        contents_df = contents_df.join(
            F.broadcast(unscanned_df.select("blob")), "blob", "left_semi"
        )
    blobs_df = contents_df.dropDuplicates(["blob"]).join(
        unscanned_df.hint("shuffle_hash"), "blob"
    )
    rule_results = [
        F.when(
            F.array_contains("rule_versions", rule.version),
            F.struct(
                F.lit(rule.version).alias("rule_version"),
                _match_rule(rule).alias("matches"),
            ),
        )
        for rule in rules
    ]
    pairs_df = blobs_df.select(
        "blob", F.inline(F.array_compact(F.array(*rule_results)))
    )
    matches_df = pairs_df.select(
        "blob", "rule_version", F.posexplode_outer("matches").alias("number", "match")
    )

    # Spark's regex extraction returns no offsets, so a match's end is the running sum of consumed lengths.
    window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum("match.passed").over(window)
    end_byte = F.sum("match.passed_bytes").over(window)
    span = F.struct(
        end - F.col("match.length"), end, end_byte - F.col("match.bytes"), end_byte
    )
    spans_df = matches_df.withColumn(
        "span", F.when(F.col("match.length").isNotNull(), span)
    )
    return spans_df.groupBy("blob", "rule_version").agg(
        F.sort_array(F.collect_list("span")).cast(_SPANS_SCHEMA).alias("spans")
    )


def _match_rule(rule: SecretRule) -> Column:
    """Return each match's span ``length`` and the length consumed since the previous match (``passed``).

    The span length is null for a match whose secret is too short.
    """

    def measure_match(match: Column) -> Column:
        consumed = F.concat(match["before"], match["whole"])
        secret = match["secret"]
        span_text = match["whole"] if rule.whole_match else secret
        length = F.when(F.length(secret) >= rule.least_length, F.length(span_text))
        return F.struct(
            F.length(consumed),
            F.octet_length(consumed),
            length,
            F.octet_length(span_text),
        )

    def measure_matches(secrets: Column) -> Column:
        prefixes = F.slice(F.split("text", rule.pattern), 1, F.size(secrets))
        full_matches = (
            F.regexp_extract_all("text", F.lit(rule.pattern), 0)
            if rule.group
            else secrets
        )
        zipped = F.arrays_zip(prefixes, full_matches, secrets).cast(
            _MATCHED_TEXTS_SCHEMA
        )
        return F.when(
            F.size(secrets) > 0,
            F.transform(zipped, measure_match).cast(_MATCHES_SCHEMA),
        ).otherwise(F.array())

    return F.transform(
        F.array(F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)),
        measure_matches,
    )[0]


def _aggregate_findings(ledger_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Collect the sorted spans of each blob that has findings under the current rules."""
    ranked_df = ledger_df.withColumn(
        "rank",
        F.array_position(_rule_version_array(rules), F.col("rule_version")).cast("int"),
    )
    kind = F.element_at(F.lit([rule.kind for rule in rules]), F.col("rank"))
    spans_df = ranked_df.filter("rank > 0").select(
        "blob", "rank", kind.alias("kind"), F.inline("spans")
    )
    sorted_spans = F.sort_array(
        F.collect_set(
            F.struct("start", "rank", "kind", "end", "start_byte", "end_byte")
        )
    )
    fields = ("kind", "start", "end", "start_byte", "end_byte")
    output_spans = F.transform(
        sorted_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )
    return spans_df.groupBy("blob").agg(output_spans.alias("spans"))


def _rule_version_array(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules])
