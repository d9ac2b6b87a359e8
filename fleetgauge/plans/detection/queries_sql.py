"""DuckDB reference SQL for detection results that need no fitting or randomness, each named after its query."""

from fleetgauge.plans.shared_sql import (
    FEATURE_CTES,
    PRECISION_RECALL_EXPRS,
    RELEASE_LOGIT_EXPR,
)

_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) as f1"
_HEURISTIC = "1 - groundedness + 0.15::double * least(hedge_count, 4)"

_CONFUSION = """
    count(*) filter (is_flagged and label) as tp, count(*) filter (is_flagged and not label) as fp,
    count(*) filter (not is_flagged and label) as fn, count(*) filter (not is_flagged and not label) as tn"""

_LABELLED_CTE = f"{FEATURE_CTES}, labelled as (select distinct * from featured where status = 'ok' and label is not null)"

_LOGGED_CTE = """
logged as (
    select scorer, score, label, model, regime
    from score_log
    join (select distinct trace_id, is_hallucination as label, model, regime, status from traces) using (trace_id)
    where score is not null and label is not null and status = 'ok'
)"""

# Defines the curve and ranked CTEs from examples (series, score, label). ROC-AUC uses the rank-sum statistic.
_RANKING_CTE = f"""
counts as (
    select series, score, count(*) as tied, count(*) filter (label) as gained,
        (sum(gained) over from_top)::bigint as tp, (sum(tied - gained) over from_top)::bigint as fp,
        (sum(gained) over whole)::bigint as positives, (sum(tied) over whole)::bigint as n
    from examples group by series, score
    window whole as (partition by series), from_top as (partition by series order by score desc)
),
curve as (select *, positives - tp as fn, n - positives - fp as tn, {PRECISION_RECALL_EXPRS}, {_F1} from counts),
ranked as (
    select *, score as threshold, positives / n as prevalence, positives between 1 and n - 1 as has_both,
        if(has_both, (sum(gained * (n - tp - fp + (tied + 1) / 2)) over whole - positives * (positives + 1) / 2)
            / (positives * (n - positives)), null) as roc_auc,
        if(has_both, sum(gained / positives * precision) over whole, null) as avg_precision
    from curve
    window whole as (partition by series)
    qualify row_number() over (partition by series order by f1 desc, score) = 1
)"""

_RANKED_SCORERS_CTE = f"{_LOGGED_CTE}, examples as (select scorer as series, score, label from logged), {_RANKING_CTE}"

DETECTOR_FEATURES = f"""
with {FEATURE_CTES}
select distinct trace_id, groundedness, hedge_count, resp_len, log_completion_tokens, log_prompt_tokens, n_tool_calls
from featured
"""

GROUNDEDNESS_BY_MODEL_DAY = f"""
with {FEATURE_CTES}
select ts::date as date, model, count(*) as traces, avg(groundedness) as avg_groundedness,
    avg({_HEURISTIC}) as avg_heuristic, avg((hedge_count > 0)::int) as hedged_rate
from featured where status = 'ok' group by all
"""

HEDGE_TERM_USAGE = f"""
with {_LABELLED_CTE}
select term, count(trace_id) as occurrences, count(distinct trace_id) as traces,
    count(distinct trace_id) filter (label) as hallucinated, hallucinated / nullif(traces, 0) as halluc_rate,
    halluc_rate / (select nullif(avg(label::int), 0) from labelled) as lift
from hedge_terms left join (select trace_id, label, unnest(answered) as term from labelled) using (term)
group by term
"""

HEURISTIC_DETECTOR_METRICS = f"""
with {_LABELLED_CTE}, examples as (select 0 as series, round({_HEURISTIC}, 9) as score, label from labelled), {_RANKING_CTE}
select coalesce(max(n), 0) as n, max(prevalence) as prevalence, max(threshold) filter (has_both) as threshold,
    max(precision) filter (has_both) as precision, max(recall) filter (has_both) as recall,
    max(f1) filter (has_both) as f1, max(roc_auc) as roc_auc, max(avg_precision) as avg_precision
from ranked
"""

DETECTOR_RELEASE_COMPARISON = f"""
with {_LABELLED_CTE},
examples as (
    select release_id as series, {RELEASE_LOGIT_EXPR} as score, label, 1 / (1 + exp(-score)) >= threshold as is_flagged
    from labelled, detector_releases
),
{_RANKING_CTE},
judged as (
    select release_id, {_CONFUSION} from detector_releases left join examples on series = release_id group by all
)
select *, {PRECISION_RECALL_EXPRS}, {_F1}, (select roc_auc from ranked where series = release_id) as roc_auc from judged
"""

SCORER_PR_CURVE = f"""
with {_RANKED_SCORERS_CTE}
select series as scorer, score as threshold, tp, fp, precision, if(positives > 0, recall, null) as recall from curve
union all select distinct series, null, 0, 0, 1, 0 from curve
"""

SCORER_BEST_THRESHOLD = f"""
with {_RANKED_SCORERS_CTE}
select series as scorer, threshold, tp, fp, fn, tn, precision, recall, f1 from ranked
"""

SCORER_RANKING_METRICS = f"""
with {_RANKED_SCORERS_CTE}
select series as scorer, n, positives, prevalence, roc_auc, avg_precision, avg_precision / prevalence as lift
from ranked
"""

SCORER_METRICS_BY_SLICE = f"""
with {_LOGGED_CTE}, examples as (select struct_pack(scorer, model, regime) as series, score, label from logged), {_RANKING_CTE}
select series.*, n, positives, roc_auc, avg_precision from ranked
"""

THRESHOLD_CARRY_OVER = f"""
with {_LOGGED_CTE}, examples as (select scorer as series, score, label from logged where regime = 'baseline'), {_RANKING_CTE},
judged as (
    select scorer, regime, threshold, count(*) as n, {_CONFUSION}
    from (
        select logged.*, threshold, logged.score >= threshold as is_flagged from logged join ranked on series = scorer
    )
    group by all
)
select scorer, regime, threshold, n, tp + fp as flagged, {PRECISION_RECALL_EXPRS}, {_F1} from judged
"""

SCORE_HISTOGRAM_PANEL = f"""
with {_LOGGED_CTE},
filled as (
    select scorer, label, least(floor(39 * score), 38)::int as bin, count(*) as in_bin
    from logged where score between 0 and 1 group by all
),
grid as (select scorer, label, sum(in_bin) as total, unnest(range(39))::int as bin from filled group by scorer, label)
select scorer, label, bin, bin / 39 as bin_low, coalesce(in_bin, 0) as n, 39 * n / total as density
from grid left join filled using (scorer, label, bin)
"""
