"""DuckDB reference SQL for the expected trial log results."""

METRIC_HISTORY_ROWS = """
WITH documents AS (
    SELECT trial_id, if(json_valid(history_json), history_json, NULL)::JSON AS history
    FROM trial_logs
), metrics AS (
    SELECT trial_id, m.key AS metric, m.value AS by_round
    FROM documents, json_each(history) m WHERE json_type(history) = 'OBJECT'
    QUALIFY m.id = max(m.id) OVER (PARTITION BY trial_id, m.key)
), entries AS (
    SELECT trial_id, metric, e.key, e.value, e.type
    FROM metrics, json_each(by_round) e WHERE json_type(by_round) = 'OBJECT'
    QUALIFY e.id = max(e.id) OVER (PARTITION BY trial_id, metric, e.key)
)
SELECT trial_id, metric, try_cast(key AS INT) AS round_index,
       try_cast(value AS DOUBLE) AS metric_value
FROM entries
WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND regexp_full_match(key, '0|[1-9][0-9]{0,8}')
"""

_LOSSES = f"SELECT * FROM ({METRIC_HISTORY_ROWS}) WHERE metric = 'mlogloss'"

RELEASE_GATE = f"""
SELECT trial_id, min(metric_value) AS best_loss,
       first(round_index ORDER BY metric_value, round_index) AS best_round,
       coalesce(best_loss < 0.5, false) AS released
FROM trial_logs LEFT JOIN ({_LOSSES}) USING (trial_id) GROUP BY trial_id
"""

EARLY_STOPPING_ROUNDS = f"""
WITH judged AS (
    SELECT *, coalesce(metric_value < min(metric_value) OVER (
        PARTITION BY trial_id ORDER BY round_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS improves
    FROM ({_LOSSES})
), stalled AS (
    SELECT *, NOT bool_or(improves) OVER (
        PARTITION BY trial_id ORDER BY round_index ROWS 4 PRECEDING
    ) AS stalls
    FROM judged
), stops AS (
    SELECT trial_id, coalesce(min(round_index) FILTER (stalls), max(round_index)) AS stop_round,
           bool_or(stalls) AS stopped_early
    FROM stalled GROUP BY trial_id
)
SELECT trial_id, stop_round, stopped_early,
       first(round_index ORDER BY metric_value, round_index) AS best_round,
       min(metric_value) AS best_loss
FROM stops JOIN judged USING (trial_id) WHERE round_index <= stop_round GROUP BY ALL
"""

PRUNED_TRIALS = f"""
SELECT trial_id, study_id, bool_or(behind) AS pruned,
       min(round_index) FILTER (behind) AS pruned_round
FROM (
    SELECT *,
           metric_value > median(metric_value) OVER (PARTITION BY study_id, round_index) AS behind
    FROM ({_LOSSES}) JOIN trial_logs USING (trial_id)
) GROUP BY ALL
"""

BEST_TRIALS = f"""
WITH finals AS (
    SELECT trial_id, arg_max(metric_value, round_index) AS final_accuracy
    FROM ({METRIC_HISTORY_ROWS}) WHERE metric = 'accuracy' GROUP BY trial_id
), winners AS (
    SELECT study_id, trial_id AS best_trial_id, final_accuracy, params_json
    FROM finals JOIN trial_logs USING (trial_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY study_id ORDER BY final_accuracy DESC, trial_id)
)
SELECT * FROM (SELECT study_id, count(*) AS trial_count FROM trial_logs GROUP BY study_id)
LEFT JOIN winners USING (study_id)
"""
