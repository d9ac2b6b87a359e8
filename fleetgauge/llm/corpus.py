"""Shared word pattern and helpers for reading, deduplicating and joining corpus documents."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.joins import lookup_join
from fleetgauge.sources.scratch import checkpoint
from fleetgauge.sources.tables import get_table_path

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# For duplicate IDs, keep the row that sorts highest on these columns.
_DEDUP_ORDER_COLUMNS = ("text", "source", "lang", "n_chars")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels`` or ``pages`` from a data directory without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, preserving all columns.

    Rows with a null ID are dropped. For duplicate IDs, the row whose text sorts highest is kept.
    Duplicates are detected using only the ID column, so only their texts are shuffled.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = checkpoint(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    sort_key = F.struct(
        "doc_id", *(name for name in _DEDUP_ORDER_COLUMNS if name in docs.columns)
    )
    duplicates = lookup_join(docs, duplicate_ids, ["doc_id"], "left_semi")
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )
    return lookup_join(docs, duplicate_ids, ["doc_id"], "left_anti").unionByName(
        deduplicated
    )


def document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a non-null ``text`` per document, using :func:`deduplicate_documents`."""
    return deduplicate_documents(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to narrow annotations on ``doc_id``, using a shuffle hash join to avoid sorting text."""
    return docs.join(annotations.hint("shuffle_hash"), "doc_id", how)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of at garbage collection.

    A job with several materialised steps then only needs enough disk for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
