"""DuckDB reference SQL for the expected tumour results."""

from tabwright.ml.expected_sql import linear_scores_sql
from tabwright.plans.requests.expected_sql import numeric_lists_sql
from tabwright.sources.schemas import TUMOUR_MEASURES

_SCALED_COLUMNS_SQL = ", ".join(f"""CASE WHEN isfinite({name})
        THEN coalesce({name} / nullif(max({name}) FILTER (isfinite({name})) OVER (), 0), 0)
        END AS {name}""" for name in TUMOUR_MEASURES)
MAX_SCALED_FEATURES = f"SELECT sample_id, {_SCALED_COLUMNS_SQL} FROM tumour_samples"

_FINITE_SAMPLES_SQL = "SELECT * FROM tumour_samples WHERE isfinite(COLUMNS('mean_.*'))"
_SCORED_SAMPLES_SQL = linear_scores_sql(_FINITE_SAMPLES_SQL, "tumour", TUMOUR_MEASURES)

EXTERNAL_MODEL_SCORES = f"""
SELECT sample_id, probability, (probability > 0.5)::INT AS prediction
FROM tumour_samples LEFT JOIN ({_SCORED_SAMPLES_SQL}) USING (sample_id)
"""

TUMOUR_ROC_CURVE = f"""
WITH levels AS (
    SELECT round(logit, 9) AS level, sum(diagnosis) AS ones, sum(1 - diagnosis) AS zeros
    FROM ({_SCORED_SAMPLES_SQL}) WHERE diagnosis IN (0, 1) GROUP BY level
)
SELECT row_number() OVER down AS point, 1 / (1 + exp(-level)) AS threshold,
       sum(zeros) OVER down / nullif(sum(zeros) OVER (), 0) AS fpr,
       sum(ones) OVER down / nullif(sum(ones) OVER (), 0) AS tpr
FROM levels WINDOW down AS (ORDER BY level DESC)
UNION ALL SELECT 0, NULL, 0, 0
"""

TUMOUR_CONFUSION_MATRIX = f"""
SELECT a::INT AS actual, p::INT AS predicted, count(sample_id) AS row_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(a, p)
LEFT JOIN ({_SCORED_SAMPLES_SQL}) ON diagnosis = a AND (logit > 0)::INT = p GROUP BY ALL
"""

_POSITIONAL_COLUMNS_SQL = ", ".join(
    f"x[{index}] AS {name}" for index, name in enumerate(TUMOUR_MEASURES, 1)
)
_REQUEST_INSTANCES_SQL = f"SELECT request_id, instance_index, {_POSITIONAL_COLUMNS_SQL} FROM ({numeric_lists_sql('tumour', 5)})"
TUMOUR_REQUEST_SCORES = f"""
SELECT request_id, instance_index, probability, (logit > 0)::INT AS prediction
FROM ({linear_scores_sql(_REQUEST_INSTANCES_SQL, "tumour", TUMOUR_MEASURES)})
"""
