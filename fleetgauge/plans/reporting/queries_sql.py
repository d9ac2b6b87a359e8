"""DuckDB SQL equivalents of the dashboard queries, each named after its PySpark counterpart."""

from fleetgauge.plans.ingest.queries_sql import MERGED_CTES
from fleetgauge.plans.metrics.queries_sql import FLEET_OVERVIEW
from fleetgauge.plans.shared_sql import CALENDAR_CTE, DECILE_DRIFT_CTES, LANDED_CTES

_PERCENTILES_IN_SECONDS = """
    quantile_cont(latency_ms::double, 0.50) / 1000 as p50_s,
    quantile_cont(latency_ms::double, 0.90) / 1000 as p90_s,
    quantile_cont(latency_ms::double, 0.99) / 1000 as p99_s"""

LAND_REPORT_AND_PUBLISH = f"""
with {LANDED_CTES}
select date, count(*) as traces, sum(total_tokens)::bigint as tokens, sum(cost_usd) as cost_usd,
    {_PERCENTILES_IN_SECONDS}, avg(is_error::int) as error_rate, avg(is_timeout::int) as timeout_rate
from landed group by date order by date
"""

TIERED_STORE_NIGHTLY_RUN = f"""
with {MERGED_CTES},
winners as (
    select * from trace_reviews
    where verdict is not null and trace_id in (select trace_id from merged where status = 'ok')
    qualify row_number() over (partition by trace_id order by reviewed_at desc, review_id desc) = 1
)
select trace_id, date, if(date > max(date) over () - 14, 'hot', 'cold') as tier, status, total_tokens, cost_usd,
    coalesce(verdict, is_hallucination) as is_hallucination, review_id
from merged left join winners using (trace_id)
"""

DASHBOARD_TILES = f"""
with amounts as (
    select * from ({FLEET_OVERVIEW})
    unpivot include nulls (amount for label in (
        total_traces as "Total Traces", total_tokens as "Total Tokens", total_cost as "Total Spend",
        p99_latency as "p99 Latency", p50_latency as "p50 Latency", error_rate as "Error rate",
        timeout_rate as "Timeout rate", halluc_rate as "Halluc rate", tenants as "Tenants", models as "Models"))
),
styled as (
    select *, unnest(
        case
            when label like 'Total%' and amount >= 1e9 then {{unit: 9, decimals: 2, pattern: '%.2fB'}}
            when label like 'Total%' and amount >= 1e6 then {{unit: 6, decimals: 2, pattern: '%.2fM'}}
            when label like 'Total%' and amount >= 1e3 then {{unit: 3, decimals: 2, pattern: '%.2fK'}}
            when label like '%rate' then {{unit: -2, decimals: 2, pattern: '%.2f%%'}}
            when label = 'p99 Latency' then {{unit: 3, decimals: 1, pattern: '%.1fs'}}
            when label = 'p50 Latency' then {{unit: 0, decimals: 0, pattern: '%.0f ms'}}
            else {{unit: 0, decimals: 0, pattern: '%.0f'}}
        end)
    from amounts
)
select label, amount, if(label = 'Total Spend', '$', '')
    || printf(pattern, round_even(round(amount * 10 ** (decimals - unit), 9), 0) / 10 ** decimals) as display
from styled
"""

MODEL_SPEND_PANEL = """
select *,
    (row_number() over (order by cost_usd nulls last, display_order, model))::int as cost_position,
    (row_number() over (order by tokens nulls last, display_order, model))::int as token_position
from (
    select model, display_order, sum(cost_usd) as cost_usd, sum(total_tokens)::bigint as tokens
    from fleet_models left join traces using (model) group by all
)
"""

LATENCY_BAND_PANEL = f"""
with {CALENDAR_CTE}
select date, {_PERCENTILES_IN_SECONDS},
    quantile_cont(latency_ms::double, 0.99) filter (watched) / 1000 as watched_p99_s, is_cutover
from traces left join fleet_models using (model) join calendar on date = ts::date
group by date, is_cutover order by date
"""

DRIFT_TIMELINE_PANEL = f"""
with {CALENDAR_CTE},
daily_values as (select 0 as series, ts::date as date, completion_tokens as value from traces where value is not null),
baseline_values as (select * from daily_values join calendar using (date) where is_baseline),
{DECILE_DRIFT_CTES}
select date, n, score_mean, psi, kl,
    case when psi >= 0.25 then 'alert' when psi >= 0.10 then 'watch' else 'stable' end as band,
    date is not distinct from (select min(date) from timeline where psi >= 0.25) as is_first_alert, is_cutover
from timeline join calendar using (date) order by date
"""
