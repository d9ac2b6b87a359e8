"""DuckDB reference SQL for the audits. Each statement is named after the corresponding query."""

from fleetgauge.plans.shared_sql import LIST_COST_EXPR

_MISPRICED = f"abs(cost_usd - {LIST_COST_EXPR}) > 1e-8 + 1e-6 * abs(cost_usd)"

DUPLICATE_TRACE_IDS = """
select trace_id, min(ts)::date as date, min(tenant) as tenant, count(*) as copies,
    min(cost_usd) * (count(*) - 1) as surplus_cost_usd
from traces group by trace_id having count(*) > 1
"""

COST_AUDIT = f"""
select distinct trace_id, model,
    case
        when price_in is null then 'unpriced_model'
        when prompt_tokens is null or completion_tokens is null then 'missing_tokens'
        when cost_usd is null then 'missing_cost'
        when {_MISPRICED} then 'mismatch'
    end as finding,
    cost_usd, {LIST_COST_EXPR} as expected_cost_usd
from traces left join fleet_models using (model) where finding is not null
"""

DERIVED_COLUMN_AUDIT = """
select trace_id, 'total_tokens' as rule_name from traces
where prompt_tokens::bigint + completion_tokens is not null
    and total_tokens is distinct from prompt_tokens::bigint + completion_tokens
union select trace_id, 'token_bounds' from traces
where prompt_tokens not between 8 and 8000 or completion_tokens not between 1 and 16000
union select trace_id, 'status_flags' from traces
where (status, is_error, is_timeout) not in (('ok', false, false), ('error', true, false), ('timeout', false, true))
union select trace_id, 'timeout_latency' from traces where status = 'timeout' and latency_ms is distinct from 30000
union select trace_id, 'label_on_failure' from traces where is_hallucination and status != 'ok'
union select trace_id, 'regime' from traces where regime != if(ts >= timestamp '2026-02-10', 'drift', 'baseline')
"""

TENANT_ROSTER_CHECK = """
select tenant, 'unlisted' as finding, count(*) as traces, coalesce(sum(cost_usd), 0) as cost_usd
from traces anti join tenant_roster using (tenant) group by tenant
union all select tenant, 'idle', 0, 0 from tenant_roster anti join traces using (tenant)
"""

DATASET_VALIDATION_SUITE = f"""
select check_name, seen::double as observed, coalesce(passes, false) as passed
from (
    select 'row_count' as check_name, count(*) as seen, seen > 0 as passes from traces
    union all select 'partitions', count(distinct ts::date) as seen, seen > 0 from traces
    union all select 'null_prompt', count(*) - count(prompt) as seen, seen = 0 from traces
    union all select 'null_cost', count(*) - count(cost_usd) as seen, seen = 0 from traces
    union all select 'repeated_ids', count(*) - count(distinct trace_id) as seen, seen = 0 from traces
    union all select 'cost_formula', count(*) as seen, seen = 0
        from traces join fleet_models using (model) where {_MISPRICED}
    union all select 'tenant_set', count(tenant) as seen, seen = 0 from ({TENANT_ROSTER_CHECK})
    union all select 'error_rate', avg(is_error::int) as seen, seen < 0.1 from traces
    union all select 'timeout_rate', avg(is_timeout::int) as seen, seen < 0.05 from traces
)
"""

ROLLUP_RECONCILIATION = """
select unnest(['overview', 'by_model', 'by_day', 'by_tenant']) as rollup_name,
    unnest([1, count(distinct model), count(distinct ts::date), count(distinct [tenant])]) as n_groups,
    count(*) as traces, coalesce(sum(total_tokens), 0)::bigint as tokens, coalesce(sum(cost_usd), 0) as cost_usd,
    true as agrees
from traces
"""

SCHEMA_AND_NULL_PROFILE = """
with counted as (
    select 'traces' as table_name, count(*) as n_rows, count(columns(*)) from traces
    union all by name
    select 'legacy_traces' as table_name, count(*) as n_rows, count(columns(*)) from legacy_traces
)
select table_name, column_name, n_values is not null as present,
    column_name in (
        'trace_id', 'ts', 'model', 'tenant', 'prompt', 'response', 'prompt_tokens', 'completion_tokens',
        'latency_ms', 'cost_usd', 'n_tool_calls', 'status', 'is_hallucination', 'regime') as required,
    n_rows, n_rows - coalesce(n_values, 0) as n_nulls, n_nulls / nullif(n_rows, 0) as null_rate
from counted unpivot include nulls (n_values for column_name in (columns(* exclude (table_name, n_rows))))
"""
