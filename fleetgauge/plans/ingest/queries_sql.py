"""DuckDB reference SQL for the expected output of the ingest jobs. Each statement is named after its query."""

from fleetgauge.plans.shared_sql import LANDED_CTES, LIST_COST_EXPR

MERGED_CTES = f"""{LANDED_CTES},
merged as (
    select *, if(trace_id in (select trace_id from traces), 'updated', 'inserted') as origin from landed
    union all by name
    select distinct *, ts::date as date, 'kept' as origin from traces anti join landed using (trace_id)
)"""

LAND_TRACES = f"with {LANDED_CTES} select * from landed"

FEED_QUARANTINE = f"""
with {LANDED_CTES}
select delivery_id, trace_id, received_at,
    case
        when trace_id is null then 'no_trace_id'
        when ts is null then 'no_time'
        when model is null or model not in (select model from fleet_models) then 'unknown_model'
        when prompt_tokens is null or completion_tokens is null then 'no_tokens'
        else 'superseded'
    end as reason
from request_feed anti join latest_deliveries using (delivery_id)
"""

UPSERT_FEED_INTO_STORE = f"""
with {MERGED_CTES}
select trace_id, date, origin, model, status, total_tokens, cost_usd from merged
"""

HOURLY_CUBE_REFRESH = f"""
with {MERGED_CTES}
select date_trunc('hour', ts) as hour_start, model, tenant, count(*) as traces,
    count(*) filter (status != 'ok') as failures,
    coalesce(sum(total_tokens), 0)::bigint as tokens, coalesce(sum(cost_usd), 0) as cost_usd
from merged group by all
"""

MERGE_REVIEW_LABELS = """
with winners as (
    select * from trace_reviews
    where verdict is not null and trace_id in (select trace_id from traces where status = 'ok')
    qualify row_number() over (partition by trace_id order by reviewed_at desc, review_id desc) = 1
)
select trace_id, stored.is_hallucination as previous_label,
    coalesce(verdict, stored.is_hallucination) as is_hallucination, review_id
from (select distinct * from traces) as stored left join winners using (trace_id)
"""

REBUILD_DAY_PARTITION = f"""
select date, count(*) as traces, sum(cost_usd) as cost_usd, date = date '2026-02-10' as rebuilt
from (
    select ts::date as date, cost_usd from traces where ts::date != date '2026-02-10'
    union all
    select ts::date, coalesce({LIST_COST_EXPR}, cost_usd)
    from (select distinct * from traces where ts::date = date '2026-02-10') left join fleet_models using (model)
)
group by date
"""

COLD_TIER_LIFECYCLE = """
select date, if(date > max(date) over () - 30, 'hot', 'cold') as tier, count(*) as traces,
    sum(total_tokens)::bigint as tokens, sum(cost_usd) as cost_usd
from (select *, ts::date as date from traces) group by date
"""

MERGED_SCHEMA_READ = """
select ts::date as date, count(*) as traces, count(regime) as with_regime, count(gateway) as with_gateway,
    count(distinct model) as models, sum(prompt_tokens)::bigint as prompt_tokens,
    sum(completion_tokens)::bigint as completion_tokens, sum(total_tokens)::bigint as total_tokens,
    sum(cost_usd) as cost_usd
from (select * from traces union all by name select * from legacy_traces) group by date
"""
