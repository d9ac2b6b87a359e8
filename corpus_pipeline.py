"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and all but the
last preserve the columns of ``docs``. Until source mixing intentionally oversamples documents, rows
are deduplicated by ID and rows with a null ID are dropped. Null text is treated as empty, empty
input produces empty output, and extra columns are passed through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import (
    join_annotations,
    deduplicate_documents,
    read_corpus_table,
)
from fleetgauge.llm.mixing import mix_sources
from fleetgauge.llm.near_dedup import near_duplicate_groups
from fleetgauge.llm.packing import pack_documents
from fleetgauge.llm.quality_classifier import classify_quality
from fleetgauge.llm.recipe import MIXTURE, TOKENIZER
from fleetgauge.llm.secret_scan import redact, scan_versions
from fleetgauge.llm.token_ids import resolve_tokenizer_path
from fleetgauge.operators.joins import lookup_join
from fleetgauge.sources.files import exists, join_path
from fleetgauge.sources.scratch import checkpoint, new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents using a classifier co-trained on the ``labels`` table."""
    return _drop_rejected(
        docs, classify_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group (five-word shingle similarity >= 0.8)."""
    return _drop_rejected(docs, near_duplicate_groups(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the modified documents."""
    docs = deduplicate_documents(docs)
    secret_spans = (
        scan_versions(docs).filter(F.size("spans") > 0).select("doc_id", "spans")
    )
    annotated = join_annotations(
        docs.select("doc_id", F.struct("*").alias("row")), secret_spans
    )
    redacted = annotated.withColumn("text", redact(F.col("row.text"), F.col("spans")))
    n_chars = F.when(F.isnull("spans"), F.col("row.n_chars")).otherwise(
        F.length("text")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Oversample or downsample each source to its target weight. Copies keep their original ID."""
    return mix_sources(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return the packed sequence segments with their IDs."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet.

    ``output_dir`` defaults to a new directory in shared scratch space. Stages already completed
    there are skipped, so an interrupted run can resume. Use a new directory when the input changes.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = join_path(output_dir, name)
        if not exists(spark, join_path(stage_dir, "_SUCCESS")):
            stage(spark, docs, sf_dir).write.parquet(
                stage_dir, mode="overwrite", compression="zstd"
            )
        docs = spark.read.parquet(stage_dir)
    return docs


def _drop_rejected(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    rejected_ids = checkpoint(filter_results.filter("not kept").select("doc_id"))
    nested_docs = deduplicate_documents(docs).select(
        "doc_id", F.struct("*").alias("row")
    )
    return lookup_join(nested_docs, rejected_ids, ["doc_id"], "left_anti").select(
        "row.*"
    )
