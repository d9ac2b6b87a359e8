"""DuckDB SQL equivalents of the drift queries that need no SVD, each named after its query."""

from fleetgauge.plans.shared_sql import (
    ALERT_FLAG_EXPRS,
    CALENDAR_CTE,
    DECILE_DRIFT_CTES,
)

_BASELINE_VALUES_CTE = "baseline_values as (select * from daily_values join calendar using (date) where is_baseline)"

_METRIC_DRIFT_CTES = f"""{CALENDAR_CTE},
daily_values as (
    unpivot (
        select ts::date as date, latency_ms::double as latency_ms, prompt_tokens, completion_tokens, n_tool_calls
        from traces
    )
    on latency_ms, prompt_tokens, completion_tokens, n_tool_calls into name series value value
),
{_BASELINE_VALUES_CTE}, {DECILE_DRIFT_CTES}"""

_WORDS_EXPR = r"regexp_extract_all(lower(coalesce(response, '')), '[\pL\pN_]{2,}')"

_TERM_FREQUENCY_CTES = f"""{CALENDAR_CTE},
responses as (select distinct trace_id, is_baseline, {_WORDS_EXPR} as words from traces join calendar on date = ts::date),
term_counts as (
    select trace_id, is_baseline, term, count(*)::int as tf
    from (
        select *, unnest(words || list_transform(words[2:], lambda word, i: words[i] || ' ' || word)) as term
        from responses
    )
    group by all
),
frequencies as (
    select term, count(*) filter (is_baseline) as df,
        1 + ln((1 + (select count(*) from responses where is_baseline)) / (1 + df)) as idf
    from term_counts group by term
)"""

BASELINE_IDF = f"with {_TERM_FREQUENCY_CTES} select * from frequencies where df > 0"

RESPONSE_TFIDF_WEIGHTS = f"""
with {_TERM_FREQUENCY_CTES}
select trace_id, term, tf, tf * idf / sqrt(sum(pow(tf * idf, 2)) over (partition by trace_id)) as weight
from term_counts join frequencies using (term)
"""

EMERGING_RESPONSE_TERMS = f"""
with responses as (select distinct trace_id, regime, response from traces where regime in ('baseline', 'drift')),
shares as (
    select word, count(*) filter (regime = 'baseline') as baseline_traces,
        count(*) filter (regime = 'drift') as drift_traces,
        greatest(baseline_traces / (select count(*) from responses where regime = 'baseline'), 1e-6) as e,
        greatest(drift_traces / (select count(*) from responses where regime = 'drift'), 1e-6) as a
    from (select regime, unnest(list_distinct({_WORDS_EXPR})) as word from responses) group by word
)
select word, (row_number() over (order by (a - e) * ln(a / e) desc, word))::int as place,
    baseline_traces, drift_traces, (a - e) * ln(a / e) as shift, a > e as rising
from shares where (select count(distinct regime) from responses) = 2 qualify place <= 100
"""

BASELINE_DECILE_EDGES = (
    f"with {_METRIC_DRIFT_CTES} select series as metric, decile, n, edge from edges"
)

DAILY_BIN_SHARES = f"""
with {_METRIC_DRIFT_CTES}
select series as metric, date, bin, in_bin as n, a as day_share, e as baseline_share, (a - e) * ln(a / e) as psi_part
from bins
"""

DRIFT_ALERT_SUMMARY = f"""
with {_METRIC_DRIFT_CTES}
select series as metric, (select max(date) from calendar where is_baseline) as last_baseline_day,
    min(date) filter (alert) as first_alert_day, arg_min(psi, date) filter (alert) as first_alert_psi,
    count(*) filter (alert) as n_alert_days, count(*) filter (watch) as n_watch_days,
    coalesce(list(date order by date) filter (alert), []) as alert_days
from (select *, {ALERT_FLAG_EXPRS} from timeline where psi is not null) group by series
"""

MODEL_LATENCY_DRIFT = f"""
with {CALENDAR_CTE},
daily_values as (
    select model as series, ts::date as date, latency_ms::double as value from traces where latency_ms is not null
),
{_BASELINE_VALUES_CTE}, {DECILE_DRIFT_CTES}
select series as model, date, n, psi, kl, {ALERT_FLAG_EXPRS} from timeline
"""

TOPIC_MIX_DRIFT = f"""
with {CALENDAR_CTE},
dated as (select date, is_baseline, [topic] as bin from traces join calendar on date = ts::date),
grid as (
    select date, bin, coalesce(in_bin, 0) as in_bin, if(is_baseline, coalesce(in_bin, 0), 0) as in_baseline
    from (select *, unnest((select list(distinct bin) from dated)) as bin from calendar)
    left join (select date, bin, count(*) as in_bin from dated group by all) using (date, bin)
),
shares as (
    select date, in_bin, greatest(in_bin / sum(in_bin) over (partition by date), 1e-6) as a,
        greatest(sum(in_baseline) over (partition by bin) / sum(in_baseline) over (), 1e-6) as e
    from grid
)
select date, sum(in_bin)::bigint as n, sum((a - e) * ln(a / e)) as psi, sum(a * ln(a / e)) as kl, {ALERT_FLAG_EXPRS}
from shares group by date
"""
