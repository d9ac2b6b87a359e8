"""Report queries that run each corpus operator over its full input table in a data directory.

Where an operator returns texts or token ids, the report contains their digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import document_texts, read_corpus_table
from fleetgauge.llm.minhash import MinHash
from fleetgauge.llm.mixing import plan_mix
from fleetgauge.llm.near_dedup import near_duplicate_groups
from fleetgauge.llm.packing import pack_documents
from fleetgauge.llm.quality_classifier import classify_quality
from fleetgauge.llm.quality_rules import apply_quality_rules
from fleetgauge.llm.recipe import MIXTURE, TOKENIZER, URL_RULES
from fleetgauge.llm.secret_scan import BASE_RULES, REPORT_RULES, scan_versions
from fleetgauge.llm.substring_dedup import remove_repeated_passages
from fleetgauge.llm.suffix_dedup import remove_repeated_bytes
from fleetgauge.llm.token_ids import resolve_tokenizer_path
from fleetgauge.llm.url_filter import filter_urls
from fleetgauge.llm.winnowing import format_fingerprint, fingerprint_documents


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's trust and distrust scores."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 100-byte substrings with an earlier occurrence."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 20-word passages with an earlier occurrence."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir), length=20
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's winnowing fingerprint."""
    fingerprints_df = fingerprint_documents(
        document_texts(read_corpus_table(spark, data_dir))
    )
    return fingerprints_df.select(
        "doc_id", format_fingerprint(F.col("text_marks")).alias("fingerprint")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using a similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), MinHash(threshold=0.85)
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report each document's credential spans as ``kind:start:end``, with a count for each base kind.

    The span of a base kind is its full match, so an assignment's span starts at the variable name.
    """
    findings_df = scan_versions(
        document_texts(read_corpus_table(spark, data_dir)),
        rules=REPORT_RULES,
        ledger_dir=ledger_dir,
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, including repeats."""
    plan_df = plan_mix(read_corpus_table(spark, data_dir), MIXTURE)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report where each piece of each tokenised document is packed, in sequences of at most 1024 tokens."""
    pieces_df = pack_documents(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    position_cols = ("sequence_id", "offset", "tier", "step_id", "rank")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *position_cols,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of good quality from the co-trained classifier, and whether it is kept."""
    return classify_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule statistics and anomaly score, and whether it is kept."""
    scored_df = apply_quality_rules(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select(
        "doc_id", *stat_cols, "base_failed", "kept", "anomaly_score", "threshold"
    )


def _total_span_length(spans_col: str) -> Column:
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )
