"""Tests for URL parsing, rule matching and trust/distrust propagation against an exact solution. Hosts are fictional."""

import numpy as np
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.url_filter import (
    PropagationConfig,
    UrlRule,
    filter_urls,
    propagate_trust,
)
from tests.llm.corpora import (
    PAGE_SCHEMA,
    collect_by_id,
    make_document_table,
    make_arrow_table,
    write_corpus,
)

EXPECTED_BY_URL = {
    None: ("", "", None, "allow"),
    "example.net/de/": ("", "", None, "allow"),
    "HTTP://WWW.Example.NET/en/A?x=/#y": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://myexample.net/en/1": ("myexample.net", "/en/1", "net/", "block"),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://planet/": ("planet", "/", None, "allow"),
    "http://bare.net?next=http://example.org/fr/": ("bare.net", "", None, "allow"),
    "https://example.com/de/1#top": (
        "example.com",
        "/de/1",
        "example.com/de/",
        "block",
    ),
    "https://example.com/en/line\nbreak": (
        "example.com",
        "/en/line\nbreak",
        None,
        "allow",
    ),
    "://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
    "https://lucky-casino.org/en/": ("lucky-casino.org", "/en/", None, "block"),
    "https://lucky-casino.org/fr/": ("lucky-casino.org", "/fr/", "org/fr/", "allow"),
    "https://roads.org/en/": ("roads.org", "/en/", None, "allow"),
}


def test_longest_matching_rule_applies_and_every_row_gets_a_verdict(spark, tmp_path):
    pages = [(page_id, url, None) for page_id, url in enumerate(EXPECTED_BY_URL)]
    data_dir = write_corpus(
        tmp_path, make_document_table({}), pages=[*pages, *pages, (None, None, "")]
    )
    expected = [
        (page_id, *fields) for page_id, fields in enumerate(EXPECTED_BY_URL.values())
    ] * 2 + [(None, *EXPECTED_BY_URL[None])]
    actual = [row[:5] for row in queries.url_verdicts(spark, data_dir).collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_trust_propagates_along_outlinks_and_distrust_along_inlinks(spark):
    html_by_host = {
        "good.test": '<a href="https://News.test/a">',
        "news.test": "<a class=x href=//bad.test>an exposure</a>",
        "farm.test": '<A HREF=\'http://bad.test/\'> <a href="http://bad.test/2"> <a href="/self">',
        "feeder.test": '<a href="http://farm.test?x">',
        "bad.test": '<a href="http://victim.test/">',
        "victim.test": '<img src="http://bad.test/"> <a data-href="http://bad.test/">',
        "fan.test": '<a href="http://uncrawled.bad.test/">',
    }
    rows = [
        (page_id, f"http://{host}/", html)
        for page_id, (host, html) in enumerate(html_by_host.items())
    ]
    pages_df = spark.createDataFrame(make_arrow_table(rows, PAGE_SCHEMA)).selectExpr(
        "*", "'x' as host", "1 as verdict"
    )
    rows_by_host = collect_by_id(
        filter_urls(
            pages_df, [UrlRule("allow", "good.test"), UrlRule("block", "bad.test")]
        ),
        "host",
    )
    assert {host for host, row in rows_by_host.items() if row.verdict == "allow"} == {
        "good.test",
        "news.test",
        "victim.test",
    }
    assert rows_by_host["feeder.test"].distrust == pytest.approx(0.15 * 0.85 / 2 * 0.85)
    assert rows_by_host["news.test"].trust > rows_by_host["news.test"].distrust > 0


def test_scores_solve_the_pagerank_equations_on_a_graph_with_a_hub(spark):
    num_hosts, damping = 300, 0.3
    adjacency = np.random.default_rng(0).random((num_hosts, num_hosts)) < 0.01
    adjacency[::2, 7] = adjacency[7, ::2] = True
    np.fill_diagonal(adjacency, False)
    links_df = spark.createDataFrame(
        [(f"h{i}", f"h{j}") for i, j in np.argwhere(adjacency)],
        "source string, target string",
    )
    seeds_df = spark.createDataFrame(
        [(f"h{i}", i < 5) for i in range(10)], "host string, is_trusted boolean"
    )
    actual = collect_by_id(
        propagate_trust(links_df, seeds_df, PropagationConfig(damping, tolerance=1e-5)),
        "host",
    )

    for column, matrix, seed_indices in (
        ("trust", adjacency, range(5)),
        ("distrust", adjacency.T, range(5, 10)),
    ):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transitions.T,
            (1 - damping) * np.isin(range(num_hosts), seed_indices),
        )
        assert [
            actual[f"h{i}"][column] if f"h{i}" in actual else 0
            for i in range(num_hosts)
        ] == pytest.approx(expected, abs=1e-5)
