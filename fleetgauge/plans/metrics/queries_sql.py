"""DuckDB SQL equivalents of the exact metrics, each named after the corresponding query."""

from fleetgauge.plans.shared_sql import LATENCY_PERCENTILE_EXPRS, RATE_EXPRS

_TOKENS_EXPR = "sum(total_tokens)::bigint as tokens"
_P99_EXPR = "quantile_cont(latency_ms::double, 0.99)"

_QUALITY_EXPRS = """
    round_even(
        0.45 * (1 - halluc_rate) + 0.35 * (1 - error_rate - timeout_rate)
        + 0.20 * 2000 / if(p99_ms < 2000, 2000, p99_ms), 4) as quality_score,
    case
        when quality_score >= 0.90 then 'A' when quality_score >= 0.80 then 'B'
        when quality_score >= 0.70 then 'C' when quality_score >= 0.60 then 'D' else 'F'
    end as grade"""

FLEET_OVERVIEW = f"""
select count(*) as total_traces, sum(total_tokens)::bigint as total_tokens, sum(cost_usd) as total_cost,
    avg(latency_ms) as avg_latency, median(latency_ms::double) as p50_latency, {_P99_EXPR} as p99_latency, {RATE_EXPRS},
    count(distinct tenant) as tenants, count(distinct model) as models
from traces
"""

METRICS_BY_MODEL = f"""
select model, count(*) as traces, {_TOKENS_EXPR}, sum(cost_usd) as cost_usd,
    1000 * avg(cost_usd) as cost_per_1k_traces, {LATENCY_PERCENTILE_EXPRS}, {RATE_EXPRS}
from traces group by model order by cost_usd desc nulls last, model
"""

METRICS_BY_DAY = f"""
select ts::date as date, count(*) as traces, sum(cost_usd) as cost_usd, {_TOKENS_EXPR}, {LATENCY_PERCENTILE_EXPRS}, {RATE_EXPRS}
from traces group by date order by date
"""

TENANT_CHARGEBACK = f"""
select tenant, count(*) as traces, sum(cost_usd) as cost_usd, {_TOKENS_EXPR}, {_P99_EXPR} as p99_ms,
    avg(is_hallucination::int) as halluc_rate
from traces group by tenant order by cost_usd desc nulls last, tenant nulls first
"""

LATENCY_BY_MODEL_DAY = f"""
select ts::date as date, model, count(*) as traces, {LATENCY_PERCENTILE_EXPRS}
from traces group by date, model order by date, model
"""

THROUGHPUT_SUMMARY = """
select median(rpm) as median_rpm, quantile_cont(rpm, 0.95) as p95_rpm, max(rpm) as peak_rpm
from (select count(*) as rpm from traces group by date_trunc('minute', ts))
"""

TENANT_THROUGHPUT = """
select tenant, count(*) as active_minutes, median(rpm) as median_rpm, quantile_cont(rpm, 0.95) as p95_rpm,
    max(rpm) as peak_rpm, first(minute order by rpm desc, minute) as peak_minute
from (select tenant, date_trunc('minute', ts) as minute, count(*) as rpm from traces group by all)
group by tenant
"""

DATE_RANGE_MODEL_METRICS = f"""
select model, count(distinct ts::date) as days, count(*) as traces, {_TOKENS_EXPR}, sum(cost_usd) as cost_usd,
    median(latency_ms::double) as p50_ms, {_P99_EXPR} as p99_ms
from traces where ts::date between date '2026-02-03' and date '2026-02-16' group by model
"""

_SHARED_MEASURE_EXPRS = f"""
    count(*) as traces, {_TOKENS_EXPR}, sum(cost_usd) as cost_usd, {_P99_EXPR} as p99_ms,
    avg(is_hallucination::int) as halluc_rate"""

METRICS_REPORT_JOB = f"""
select 'overview' as report, null::varchar as slice_name, {_SHARED_MEASURE_EXPRS} from traces
union all select 'by_model', model, {_SHARED_MEASURE_EXPRS} from traces group by model
union all select 'by_day', ts::date::varchar as day, {_SHARED_MEASURE_EXPRS} from traces group by day
union all select 'by_tenant', tenant, {_SHARED_MEASURE_EXPRS} from traces group by tenant
"""

DAILY_ROLLUP_REFRESH = f"""
select ['date+model', 'date+tenant', 'date'][grouping(model, tenant)] as grain, date, model, tenant,
    count(*) as traces, {_TOKENS_EXPR}, sum(cost_usd) as cost_usd, {LATENCY_PERCENTILE_EXPRS}, {RATE_EXPRS}
from (select *, ts::date as date from traces) group by grouping sets ((date), (date, model), (date, tenant))
"""

REGIME_RATES = f"""
with rates as (select regime, count(*) as traces, {RATE_EXPRS} from traces group by regime)
select *,
    error_rate - (select error_rate from rates where regime = 'baseline') as error_change,
    halluc_rate - (select halluc_rate from rates where regime = 'baseline') as halluc_change
from rates
"""

REGIME_TAIL_LATENCY = f"""
select model,
    {_P99_EXPR} filter (regime = 'baseline') as baseline_p99_ms,
    {_P99_EXPR} filter (regime = 'drift') as drift_p99_ms,
    drift_p99_ms / nullif(baseline_p99_ms, 0) as p99_ratio,
    coalesce(drift_p99_ms > 1.4 * baseline_p99_ms, false) as regressed
from traces where status = 'ok' group by model
"""

TOPIC_USAGE_BY_REGIME = """
select regime, topic, coalesce(bool_or(is_long), false) as is_long, count(*) as traces,
    count(*) / sum(count(*)) over (partition by regime) as traffic_share,
    avg(completion_tokens) as avg_completion_tokens, avg(n_tool_calls) as avg_tool_calls,
    avg(is_hallucination::int) as halluc_rate
from traces left join topic_catalog using (topic) group by regime, topic
"""

USAGE_CUBE = f"""
select
    ['date+model+tenant', 'date+model', 'date+tenant', 'date', 'model+tenant', 'model', 'tenant', 'all']
        [grouping(date, model, tenant) + 1] as grain,
    date, model, tenant, count(*) as traces, {_TOKENS_EXPR}, sum(cost_usd) as cost_usd,
    avg(is_error::int) as error_rate, {_P99_EXPR} as p99_ms
from (select *, ts::date as date from traces) group by cube (date, model, tenant) having count(*) > 0
"""

ROLLING_LATENCY_SLO = f"""
with timed as (select model, ts::date as date, latency_ms from traces where latency_ms is not null)
select days.model, days.date, count(*) as n, {_P99_EXPR} as p99_ms, avg((latency_ms > 2000)::int) as slow_rate,
    2000 / greatest(p99_ms, 2000) as latency_health
from (select distinct model, date from timed) as days
join timed on timed.model = days.model and timed.date between days.date - 6 and days.date
group by days.model, days.date
"""

TOP_USERS_BY_SPEND = """
with users as (
    select tenant, user_id, count(*) as traces, coalesce(sum(total_tokens), 0)::bigint as tokens,
        round(coalesce(sum(cost_usd), 0), 9) as spent, sum(sum(cost_usd)) over (partition by tenant) as bill
    from traces group by tenant, user_id
)
select tenant, (row_number() over (partition by tenant order by spent desc, user_id))::int as place,
    user_id, traces, tokens, spent as cost_usd, spent / nullif(bill, 0) as spend_share
from users where user_id is not null qualify place <= 10
"""

MODEL_SCORECARD = f"""
select * replace (round_even(cost_per_1k_traces, 4) as cost_per_1k_traces), {_QUALITY_EXPRS}
from ({METRICS_BY_MODEL}) order by quality_score desc nulls last, model
"""

FLEET_QUALITY_ROLLUP = f"""
select coalesce(sum(traces), 0)::bigint as total_traces, coalesce(sum(cost_usd), 0) as total_cost_usd,
    coalesce(sum(quality_score * share), 0) as weighted_quality,
    coalesce(sum(halluc_rate * share), 0) as weighted_halluc_rate,
    first(model order by quality_score desc nulls last, model) as best_model,
    last(model order by quality_score desc nulls last, model) as worst_model
from (select *, traces / sum(traces) over () as share from ({MODEL_SCORECARD}))
"""

DAILY_MODEL_SCORECARD = f"""
with daily as (select ts::date as date, model, count(*) as traces, {_P99_EXPR} as p99_ms, {RATE_EXPRS} from traces group by all)
select *, lag(grade) over (partition by model order by date) as previous_grade
from (select *, {_QUALITY_EXPRS} from daily)
"""
