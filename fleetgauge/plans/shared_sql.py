"""DuckDB SQL expressions and CTEs shared across query modules."""

RATE_EXPRS = """
    avg(is_error::int) as error_rate,
    avg(is_timeout::int) as timeout_rate,
    avg(is_hallucination::int) as halluc_rate"""

LATENCY_PERCENTILE_EXPRS = """
    quantile_cont(latency_ms::double, 0.50) as p50_ms,
    quantile_cont(latency_ms::double, 0.90) as p90_ms,
    quantile_cont(latency_ms::double, 0.99) as p99_ms"""

LIST_COST_EXPR = "(prompt_tokens * price_in + completion_tokens * price_out) / 1e6"

ALERT_FLAG_EXPRS = "coalesce(psi >= 0.25, false) as alert, coalesce(psi >= 0.10 and psi < 0.25, false) as watch"

PRECISION_RECALL_EXPRS = """
    coalesce(tp / nullif(tp + fp, 0), 0) as precision,
    coalesce(tp / nullif(tp + fn, 0), 0) as recall"""

# Defines landed: traces built from the deduplicated request feed.
LANDED_CTES = f"""
latest_deliveries as (
    select * replace (
            least(greatest(prompt_tokens, 8), 8000)::int as prompt_tokens,
            least(greatest(completion_tokens, 1), 16000)::int as completion_tokens),
        case when timed_out then 'timeout' when errored then 'error' else 'ok' end as status
    from request_feed join fleet_models using (model)
    where trace_id is not null and ts is not null and prompt_tokens is not null and completion_tokens is not null
    qualify delivery_id = max(delivery_id) over (partition by trace_id)
),
landed as (
    select trace_id, ts, model, tenant, user_id, topic, prompt, response, prompt_tokens, completion_tokens,
        prompt_tokens + completion_tokens as total_tokens,
        if(status = 'timeout', 30000, latency_ms)::float as latency_ms,
        {LIST_COST_EXPR} as cost_usd,
        n_tool_calls, status, status = 'error' as is_error, status = 'timeout' as is_timeout,
        if(status = 'ok', flagged, false) as is_hallucination,
        if(ts >= timestamp '2026-02-10', 'drift', 'baseline') as regime,
        ts::date as date
    from latest_deliveries
)"""

# Defines calendar: distinct trace dates with baseline and cutover flags.
CALENDAR_CTE = """
calendar as (
    select date,
        row_number() over (order by date) <= greatest(2, 2 * count(*) over () // 5) as is_baseline,
        row_number() over (order by date) = 41 as is_cutover
    from (select distinct ts::date as date from traces)
)"""

# Defines edges, bins and timeline. Requires baseline_values (series, value) and daily_values (series, date, value).
DECILE_DRIFT_CTES = """
sorted_baselines as (
    select series, list(value order by value) as sorted, count(*) as n from baseline_values group by series
),
edges as (
    select series, decile::int as decile, n,
        sorted[decile * (n - 1) // 10 + 1] as low,
        low + (sorted[(decile * (n - 1) + 9) // 10 + 1] - low) * (decile * (n - 1) % 10 / 10) as edge
    from sorted_baselines, range(1, 10) as deciles(decile)
),
edge_lists as (select series, list(edge) as cuts from edges group by series),
baseline_counts as (
    select series, len(list_filter(cuts, lambda cut: cut <= value)) as bin,
        count(*) / sum(count(*)) over (partition by series) as share
    from baseline_values join edge_lists using (series) group by series, bin
),
daily_counts as (
    select series, date, len(list_filter(cuts, lambda cut: cut <= value)) as bin, count(*) as in_bin
    from daily_values join edge_lists using (series) group by all
),
series_days as (select series, date, count(*) as n, avg(value) as score_mean from daily_values group by all),
bins as (
    select series, date, bin::int as bin, coalesce(in_bin, 0) as in_bin,
        greatest(coalesce(in_bin, 0) / n, 1e-6) as a, greatest(coalesce(share, 0), 1e-6) as e
    from (select *, unnest(range(10)) as bin from series_days semi join edge_lists using (series))
    left join daily_counts using (series, date, bin)
    left join baseline_counts using (series, bin)
),
timeline as (
    select series, date, n, score_mean, sum((a - e) * ln(a / e)) as psi, sum(a * ln(a / e)) as kl
    from series_days left join bins using (series, date) group by all
)"""

# Defines featured: every trace with its response tokens and six features.
FEATURE_CTES = r"""
tokenised as (
    select *,
        regexp_extract_all(coalesce(prompt, ''), '[^\pZ\t-\r\x{85}]+') as asked,
        regexp_extract_all(coalesce(response, ''), '[^\pZ\t-\r\x{85}]+') as answered,
        (select list(term) from hedge_terms) as lexicon
    from traces
),
featured as (
    select trace_id, ts, model, status, is_hallucination as label, answered,
        coalesce(len(list_intersect(asked, answered)) / nullif(list_unique(asked || answered), 0), 0) as groundedness,
        len(list_filter(answered, lambda token: list_contains(lexicon, token)))::int as hedge_count,
        len(answered)::int as resp_len,
        ln(1 + greatest(completion_tokens, 0)::double) as log_completion_tokens,
        ln(1 + greatest(prompt_tokens, 0)::double) as log_prompt_tokens,
        greatest(n_tool_calls, 0)::int as n_tool_calls
    from tokenised
)"""

RELEASE_LOGIT_EXPR = """(
    intercept + w_groundedness * groundedness + w_hedge_count * hedge_count + w_resp_len * resp_len
    + w_log_completion_tokens * log_completion_tokens + w_log_prompt_tokens * log_prompt_tokens
    + w_n_tool_calls * n_tool_calls)"""
