"""Match logged scores to the human reviews that follow them within 72 hours.

Either side may arrive first or arbitrarily late, so a stream-stream join would need unbounded state.
Instead, both streams are appended to a date-partitioned event log, and each batch recomputes the
matches for its traces from the surrounding partitions.

The number of pairs for a trace can be as large as its score count times its review count. To avoid
this fan-out, the table stores one row per score and verdict with a ``pairs`` count. Use
:func:`get_reviews_for_score` to read the individual reviews from the log.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import collect_distinct_dates, with_date
from fleetgauge.functions.confusion import confusion_counts, confusion_rates
from fleetgauge.operators.joins import KeySet, union_by_name
from fleetgauge.operators.running import with_running_totals
from fleetgauge.sources.day_table import DayTable, date_partition_filter
from fleetgauge.sources.files import join_path
from fleetgauge.sources.schemas import (
    SCORE_LOG_SCHEMA,
    TRACE_REVIEWS_SCHEMA,
    extend_schema,
    build_schema,
)
from fleetgauge.streaming.runner import StreamJob

MATCH_WINDOW_DAYS = 3

# A trace counts as flagged when its score is at or above this threshold.
FLAG_THRESHOLD = 0.5


def match_streams(job: StreamJob) -> DataFrame:
    """Upsert matches from the score and review streams, and return the matched table once both finish."""
    events = union_score_and_review_events(
        job.read("score_log"), job.read("trace_reviews")
    )
    event_log = _get_event_log(job.spark, job.folder)
    match_schema = extend_schema(SCORE_LOG_SCHEMA, verdict="boolean", pairs="long")
    match_table = DayTable(
        job.spark, join_path(job.folder, "matched_pairs"), match_schema, ("trace_id",)
    )

    def upsert_matches(batch_df: DataFrame, _: int) -> None:
        event_log.append(batch_df)
        score_days = _shift_days(
            collect_distinct_dates(batch_df), range(-MATCH_WINDOW_DAYS, 1)
        )
        candidate_events = KeySet(batch_df, "trace_id").keep(
            event_log.read_days(_shift_days(score_days, range(MATCH_WINDOW_DAYS + 1)))
        )
        match_table.upsert(
            matched_pairs(candidate_events).filter(date_partition_filter(score_days)),
            [*SCORE_LOG_SCHEMA.names, "verdict"],
        )

    job.each_batch(events, "matched_pairs", upsert_matches)
    return match_table.read()


def get_reviews_for_score(
    spark: SparkSession, folder: str, trace_id: int, scored_at: datetime
) -> DataFrame:
    """Return the reviews matched to a score, reading four date partitions of the event log in ``folder``."""
    window_start = f"timestamp_ntz'{scored_at.isoformat()}'"
    candidate_events = _get_event_log(spark, folder).read_days(
        _shift_days([scored_at.date()], range(MATCH_WINDOW_DAYS + 1))
    )
    reviews = candidate_events.filter(
        (F.col("trace_id") == trace_id) & F.col("verdict").isNotNull()
    )
    matched_reviews = reviews.filter(
        f"moment between {window_start} and {window_start} + interval {MATCH_WINDOW_DAYS} days"
    )
    return (
        matched_reviews.withColumnRenamed("moment", "reviewed_at")
        .select(TRACE_REVIEWS_SCHEMA.names)
        .distinct()
    )


def union_score_and_review_events(
    score_log: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Union non-null scores and review verdicts into events with ``moment`` (event time) and ``date`` columns."""
    scores = score_log.filter("score is not null").withColumnRenamed(
        "scored_at", "moment"
    )
    verdicts = reviews.filter("verdict is not null").withColumnRenamed(
        "reviewed_at", "moment"
    )
    return with_date(union_by_name([scores, verdicts]), "moment")


def matched_pairs(events: DataFrame) -> DataFrame:
    """Count the distinct matching reviews for each distinct score and verdict, as ``pairs``.

    Uses a sweep line to avoid materializing the pairs. Each review emits +1 at 72 hours before its
    timestamp and -1 just after it, so a trace's running total at each score is the number of matches.
    """
    epoch_micros_expr = (
        "(moment - timestamp_ntz'1970-01-01 00:00:00') div interval 1 microsecond"
    )
    distinct_events = events.distinct().withColumn("tick", F.expr(epoch_micros_expr))
    window_micros = timedelta(days=MATCH_WINDOW_DAYS) // timedelta(microseconds=1)
    review_deltas = (
        distinct_events.filter("verdict is not null")
        .selectExpr(
            "trace_id",
            "verdict",
            f"stack(2, tick - {window_micros}, 1, tick + 1, -1) as (tick, step)",
        )
        .selectExpr(
            "trace_id",
            "tick",
            "if(verdict, step, 0) as confirming",
            "if(verdict, 0, step) as clearing",
        )
    )
    running_totals = with_running_totals(
        union_by_name([distinct_events.filter("score is not null"), review_deltas]),
        ["trace_id"],
        F.col("tick"),
        ["confirming", "clearing"],
    )
    unpivot_expr = "stack(2, true, running_confirming, false, running_clearing) as (verdict, pairs)"
    scores = running_totals.filter("score is not null").withColumnRenamed(
        "moment", "scored_at"
    )
    return scores.selectExpr("date", *SCORE_LOG_SCHEMA.names, unpivot_expr).filter(
        "pairs > 0"
    )


def compute_daily_precision(pairs: DataFrame) -> DataFrame:
    """Compute confusion counts, precision and recall against review verdicts, per scorer and scoring date."""
    positive_count = F.expr("if(verdict, pairs, 0)")
    negative_count = F.expr("if(verdict, 0, pairs)")
    count_exprs = confusion_counts(
        F.col("score") >= FLAG_THRESHOLD, positive_count, negative_count
    )
    return (
        pairs.groupBy("scorer", "date")
        .agg(*count_exprs)
        .withColumns(confusion_rates())
        .drop("f1")
    )


def _get_event_log(spark: SparkSession, folder: str) -> DayTable:
    score_schema = build_schema(
        trace_id="long", moment="timestamp_ntz", scorer="string", score="double"
    )
    event_schema = extend_schema(
        score_schema, review_id="long", reviewer="string", verdict="boolean"
    )
    return DayTable(
        spark, join_path(folder, "score_and_review_log"), event_schema, ("trace_id",)
    )


def _shift_days(days: Iterable[date], offsets: range) -> set[date]:
    return {day + timedelta(days=offset) for day in days for offset in offsets}
