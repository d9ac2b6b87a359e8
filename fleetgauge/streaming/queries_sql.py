"""DuckDB batch SQL defining the expected results of the streaming queries with the same names."""

from fleetgauge.plans.shared_sql import (
    ALERT_FLAG_EXPRS,
    CALENDAR_CTE,
    DECILE_DRIFT_CTES,
    FEATURE_CTES,
    LANDED_CTES,
    PRECISION_RECALL_EXPRS,
    RELEASE_LOGIT_EXPR,
)

STREAM_LAND_TRACES = f"""
with {LANDED_CTES}
select trace_id, date, model, tenant, status, total_tokens, latency_ms, cost_usd from landed
"""

STREAM_HOURLY_CUBE = """
select date_trunc('hour', ts) as hour_start, model, tenant, count(*) as traces,
    count(*) filter (is_error) as errors, count(*) filter (is_timeout) as timeouts,
    count(*) filter (is_hallucination) as hallucinations, count(is_hallucination) as labelled,
    coalesce(sum(total_tokens), 0)::bigint as tokens, coalesce(sum(cost_usd), 0) as cost_usd
from (select distinct * from traces) group by all
"""

STREAM_REQUESTS_PER_MINUTE = """
select date_trunc('minute', ts) as minute_start, count(*) filter (on_time) as rpm,
    count(*) filter (on_time and errored and timed_out is not true) as errors,
    count(*) filter (on_time and timed_out) as timeouts, count(*) filter (not on_time) as late
from (select *, received_at <= ts + interval 1 hour as on_time from request_feed where ts is not null)
group by all
"""

STREAM_INLINE_SCORING = f"""
with {FEATURE_CTES},
served as (
    select distinct *, (select max(release_id) from detector_releases where live_from <= ts) as release_id
    from featured where status = 'ok'
)
select trace_id, release_id, 1 / (1 + exp(-{RELEASE_LOGIT_EXPR})) as score, score >= threshold as flagged
from served left join detector_releases using (release_id)
"""

STREAM_DRIFT_ALERTS = f"""
with {CALENDAR_CTE},
baseline_values as (
    select 0 as series, completion_tokens as value from traces join calendar on date = ts::date
    where is_baseline and value is not null
),
daily_values as (
    select 0 as series, ts::date as date, completion_tokens as value from request_feed
    where ts is not null and value is not null
),
{DECILE_DRIFT_CTES}
select date, n, psi, kl, {ALERT_FLAG_EXPRS} from timeline where psi is not null
"""

STREAM_SCORE_REVIEW_MATCH = f"""
select scorer, scored_at::date as date,
    count(*) filter (score >= 0.5 and verdict) as tp, count(*) filter (score >= 0.5 and not verdict) as fp,
    count(*) filter (score < 0.5 and verdict) as fn, count(*) filter (score < 0.5 and not verdict) as tn,
    {PRECISION_RECALL_EXPRS}
from (select distinct * from score_log) join (select distinct * from trace_reviews) using (trace_id)
where score is not null and verdict is not null and reviewed_at between scored_at and scored_at + interval 72 hour
group by scorer, date
"""
