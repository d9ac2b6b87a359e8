"""TF-IDF weights fitted on baseline texts, and embeddings based on their leading singular vectors.

A *documents* DataFrame has one row per text: an id, any passthrough columns, and the
``term_counts`` produced by :func:`count_terms`. With grouping keys, each group is a separate corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetgauge.functions.numeric import order_free_sum
from fleetgauge.functions.text import term_counts
from fleetgauge.operators.joins import (
    join_group_values,
    null_safe_join,
    salted_join,
    deduplicate_by_key,
)
from fleetgauge.operators.lanczos import leading_singular_vector
from fleetgauge.operators.svd import sparse_singular_vectors
from fleetgauge.sources.files import join_path
from fleetgauge.sources.scratch import cached, checkpoint

# The most frequent terms are broadcast, up to these count and size limits. Rarer terms use a shuffle join.
COMMON_TERMS = 2**19
COMMON_TERM_BYTES = 32 * 2**20

# Target text size per partition; the term counts take several times as much memory. Partitions are
# smaller if cores would otherwise be idle. ROW_BYTES is the assumed per-row overhead on top of the text.
TASK_TEXT_BYTES = 8 * 2**20
LEAST_TASK_TEXT_BYTES = 2**19
ROW_BYTES = 16

# Target rows per partition in the rare-term join, counting both document terms and vocabulary rows.
TASK_RARE_TERMS = 2**19

# Residual tolerance at which the leading vector is accurate to about ten digits.
FULL_CONVERGENCE = 1e-11

# Response scores below SCORE_FLOOR are set to 0. For a fully converged fit, any score below
# NOISE_FLOOR is rounding error around a true 0 and must tie with 0.
SCORE_FLOOR = 1e-6
NOISE_FLOOR = 1e-10


def estimate_text_partitions(df: DataFrame, column: str) -> int:
    """Estimate the number of partitions needed to count terms in a text column. Scans the column once."""
    (total_bytes,) = df.selectExpr(
        f"coalesce(sum(octet_length(`{column}`)), 0) + count(*) * {ROW_BYTES}"
    ).first()
    min_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // LEAST_TASK_TEXT_BYTES,
    )
    return max(total_bytes // TASK_TEXT_BYTES + 1, min_partitions)


def deduplicate_and_repartition(df: DataFrame, key: str, column: str) -> DataFrame:
    """Deduplicate and repartition by ``key``, sizing partitions by the amount of text in ``column``.

    Scan partitions are sized by compressed bytes, and the baseline dates fall in only a few of them.
    """
    return deduplicate_by_key(df, key).repartition(
        estimate_text_partitions(df, column), key
    )


def count_terms(df: DataFrame, column: str, hashed: bool = False) -> DataFrame:
    """Replace a text column with its ``term_counts``."""
    return df.withColumn("term_counts", term_counts(column, hashed)).drop(column)


@dataclass(frozen=True)
class TfidfModel:
    """A fitted vocabulary, stored as DataFrames because it grows with the baseline.

    ``terms`` holds the keys, ``term``, ``df``, ``idf``, a ``column`` index and ``is_common``; an
    embedding adds ``loadings`` and ``singular_values``. ``corpora`` holds the keys and the number
    of baseline ``documents``. ``all_common`` is true if the whole vocabulary can be broadcast.
    """

    terms: DataFrame
    corpora: DataFrame
    all_common: bool

    @classmethod
    def fit(cls, baseline: DataFrame, by: Sequence[str] = ()) -> "TfidfModel":
        """Fit smoothed inverse document frequencies: ``1 + ln((1 + N) / (1 + df))``."""
        corpora = checkpoint(baseline.groupBy(*by).agg(F.expr("count(*) as documents")))
        occurrences = baseline.select(
            *by, F.explode_outer("term_counts.term").alias("term")
        )
        doc_frequencies = (
            occurrences.filter("term is not null")
            .groupBy(*by, "term")
            .agg(F.expr("count(*) as df"))
        )
        derived_columns = {
            "idf": _idf(F.col("df")),
            "column": F.monotonically_increasing_id(),
        }
        terms = checkpoint(
            join_group_values(doc_frequencies, corpora, by)
            .withColumns(derived_columns)
            .drop("documents")
        )
        min_broadcast_freq = _broadcast_frequency_threshold(terms, by)
        return cls(
            terms.withColumn("is_common", F.col("df") >= min_broadcast_freq),
            corpora,
            min_broadcast_freq == 1,
        )

    @classmethod
    def fit_embedding(
        cls,
        baseline: DataFrame,
        by: Sequence[str] = (),
        dimensions: int = 1,
        tolerance: float = FULL_CONVERGENCE,
    ) -> "TfidfModel":
        """Fit the weights and the leading right singular vectors of the uncentred baseline matrix.

        Documents are identified by ``trace_id``. A single hashed corpus has a fixed number of columns and supports
        multiple dimensions. Any other vocabulary is unbounded and stays on the executors regardless of its size.
        """
        is_bounded = not by and _has_hashed_terms(
            baseline.select(F.inline("term_counts"))
        )
        if dimensions > 1 and not is_bounded:
            raise ValueError("several dimensions need a single corpus of hashed terms")
        # Two flat arrays use far less memory than one array of structs.
        with cached(
            baseline.selectExpr(
                "trace_id as row", *by, "term_counts.term", "term_counts.tf"
            )
        ) as counts:
            documents = counts.select(
                "row", *by, F.arrays_zip("term", "tf").alias("term_counts")
            )
            model = cls.fit(documents, by)
            # Matrix rows keep the partitioning of their texts, which is already sized for the workload.
            matrix = checkpoint(model._matrix(documents))
        if is_bounded:
            vectors = sparse_singular_vectors(matrix, dimensions, tolerance)
        else:
            vectors = leading_singular_vector(matrix, by, tolerance)
        return replace(model, terms=checkpoint(model.terms.join(vectors, "column")))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TfidfModel":
        """Load a model written by :meth:`save`."""
        terms, corpora = (
            spark.read.parquet(join_path(folder, name)) for name in ("terms", "corpora")
        )
        return cls(terms, corpora, terms.filter("not is_common").isEmpty())

    def save(self, folder: str) -> None:
        """Write the model to ``folder`` so that later dates can be embedded with the same fit."""
        self.terms.write.parquet(
            join_path(folder, "terms"), "overwrite", compression="zstd"
        )
        self.corpora.write.parquet(join_path(folder, "corpora"), "overwrite")

    @property
    def by(self) -> list[str]:
        return [name for name in self.corpora.columns if name != "documents"]

    @property
    def hashed(self) -> bool:
        return _has_hashed_terms(self.terms)

    def weights(self, documents: DataFrame) -> DataFrame:
        """Return one row per document and term, with ``tf`` and a ``weight`` L2-normalised per document."""
        doc_window = Window.partitionBy(*_passthrough_columns(documents))
        l2_norm = F.sqrt(F.expr("sum(raw_weight * raw_weight)").over(doc_window))
        doc_terms = self._look_up(documents, together=True).filter("term is not null")
        return doc_terms.withColumn("weight", F.col("raw_weight") / l2_norm)

    def embed(self, documents: DataFrame, dimensions: int) -> DataFrame:
        """Compute each document's ``embedding`` by projecting its weights onto the fitted singular vectors."""
        l2_norm = F.sqrt(order_free_sum(F.expr("raw_weight * raw_weight")))
        projections = (
            order_free_sum(F.expr(f"raw_weight * loadings[{k}]"))
            for k in range(dimensions)
        )
        coordinates = (
            F.coalesce(projection / l2_norm, F.lit(0.0)) for projection in projections
        )
        doc_terms = self._look_up(documents, together=True)
        return doc_terms.groupBy(*_passthrough_columns(documents)).agg(
            F.array(*coordinates).alias("embedding")
        )

    def score(self, documents: DataFrame, floor: float = SCORE_FLOOR) -> DataFrame:
        """Compute each document's ``score``: its projection onto the leading vector, or 0 if below ``floor``."""
        thresholded_score = F.expr(f"if(embedding[0] < {floor}D, 0D, embedding[0])")
        return (
            self.embed(documents, 1)
            .withColumn("score", thresholded_score)
            .drop("embedding")
        )

    def _matrix(self, documents: DataFrame) -> DataFrame:
        """Build a sparse row per non-empty baseline document, as arrays of ``columns`` and L2-normalised ``weights``."""
        sparse_rows = (
            self._look_up(documents, together=True)
            .filter("term is not null")
            .groupBy(*_passthrough_columns(documents))
            .agg(
                F.expr("collect_list(struct(column, raw_weight)) as cells"),
                F.expr("sqrt(sum(raw_weight * raw_weight)) as length"),
            )
        )
        return sparse_rows.selectExpr(
            *_passthrough_columns(documents),
            "cells.column as columns",
            "transform(cells.raw_weight, x -> x / length) as weights",
        )

    def _look_up(self, documents: DataFrame, together: bool = False) -> DataFrame:
        """Return one row per document and term with its ``raw_weight``. Empty documents get a null term.

        Only terms missing from the broadcast are shuffled. With ``together``, they are repartitioned back,
        so that documents already partitioned by id can be grouped without another shuffle.
        """
        docs_with_idf = join_group_values(
            documents,
            self.corpora.select(*self.by, _idf(F.lit(0)).alias("unseen_idf")),
            self.by,
        )
        doc_terms = docs_with_idf.select(
            *_passthrough_columns(documents),
            "unseen_idf",
            F.inline_outer("term_counts"),
        )
        join_keys = [*self.by, "term"]
        joined = null_safe_join(
            doc_terms, F.broadcast(self.terms.filter("is_common")), join_keys, "left"
        )
        if not self.all_common:
            is_resolved = F.expr("is_common is not null or term is null")
            # Read the documents twice: materialising all their terms would take many times the size of the text.
            unmatched = checkpoint(
                joined.filter(~is_resolved).select(doc_terms.columns)
            )
            rare_terms = self.terms.filter("not is_common")
            num_partitions = (
                unmatched.count() + rare_terms.count()
            ) // TASK_RARE_TERMS + 1
            # Salt the join: a term that was rare or unseen in the baseline may be a hot key now, e.g. in an abuse spike.
            rare_joined = salted_join(
                unmatched, rare_terms, join_keys, "left", num_partitions
            )
            if together:
                rare_joined = rare_joined.repartition(
                    unmatched.rdd.getNumPartitions() or 1,
                    _passthrough_columns(documents)[0],
                )
            joined = joined.filter(is_resolved).unionByName(rare_joined)
        return joined.withColumn("raw_weight", F.expr("tf * coalesce(idf, unseen_idf)"))


def _has_hashed_terms(terms: DataFrame) -> bool:
    return not isinstance(terms.schema["term"].dataType, StringType)


def _idf(document_frequency: Column) -> Column:
    return 1 + F.ln(F.expr("1 + documents") / (1 + document_frequency))


def _passthrough_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "term_counts"]


def _broadcast_frequency_threshold(terms: DataFrame, by: Sequence[str]) -> int:
    """Return the smallest power of two such that the terms with at least that ``df`` fit in a broadcast."""
    key_bytes = F.octet_length(
        F.concat_ws("", *(F.col(key).cast("string") for key in [*by, "term"]))
    )
    frequency_buckets = terms.groupBy(F.expr("length(bin(df)) as bits")).agg(
        F.count("*"), F.sum(key_bytes)
    )
    remaining_terms = COMMON_TERMS
    remaining_bytes = COMMON_TERM_BYTES
    for bit_length, num_terms, num_bytes in sorted(
        frequency_buckets.collect(), reverse=True
    ):
        remaining_terms = remaining_terms - num_terms
        remaining_bytes = remaining_bytes - num_bytes
        if remaining_terms < 0 or remaining_bytes < 0:
            return 2**bit_length
    return 1
