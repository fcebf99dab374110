"""DuckDB reference queries for the exact expected cover results."""

from tabwright.operators.expected_sql import (
    box_stats,
    correlations,
    histograms_sql,
    pair_counts_sql,
)
from tabwright.plans.requests.expected_sql import numeric_lists_sql
from tabwright.sources.schemas import COVER_FEATURES, TERRAIN_MEASURES

_CELLS = "SELECT * FROM cover_cells"

COVER_CORRELATIONS = correlations(_CELLS, [*COVER_FEATURES, "cover_type"])
TERRAIN_HISTOGRAMS = histograms_sql(_CELLS, TERRAIN_MEASURES)
TERRAIN_PAIR_COUNTS = pair_counts_sql(_CELLS, TERRAIN_MEASURES)
TERRAIN_BOX_STATS = f"""
SELECT * REPLACE (lower_whisker::INT AS lower_whisker, upper_whisker::INT AS upper_whisker)
FROM ({box_stats(_CELLS, TERRAIN_MEASURES)})
"""


def _classification_sql(source_sql: str, key_columns: str) -> str:
    """Build SQL to classify rows whose list column ``x`` holds an ID followed by the features."""
    return f"""
    WITH weights AS (
        SELECT *, list_position({["id", *COVER_FEATURES]}, feature) AS place
        FROM model_weights WHERE model_name = 'cover'
    ), scores AS (
        SELECT {key_columns}, class_index, sum(weight * if(feature = 'intercept', 1, x[place])) AS score
        FROM ({source_sql}), weights GROUP BY ALL
    ), odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY {key_columns})) AS e FROM scores)
    SELECT {key_columns}, list(p ORDER BY class_index) AS probabilities,
           first(class_index ORDER BY score DESC, class_index) AS prediction
    FROM (SELECT *, e / sum(e) OVER (PARTITION BY {key_columns}) AS p FROM odds) GROUP BY ALL
    """


_LABELLED = f"""
SELECT id, cover_type, [id, {", ".join(COVER_FEATURES)}] AS x
FROM (SELECT * FROM cover_cells WHERE COLUMNS(*) IS NOT NULL) WHERE cover_type BETWEEN 0 AND 7
"""
_SCORED = _classification_sql(_LABELLED, "id, cover_type")

COVER_CONFUSION_MATRIX = f"""
SELECT a::INT AS actual, p::INT AS predicted, count(id) AS row_count
FROM (SELECT cell // 8 AS a, cell % 8 AS p FROM range(64) t(cell))
LEFT JOIN ({_SCORED}) ON cover_type = a AND prediction = p GROUP BY ALL
"""

COVER_MODEL_EVALUATION = f"""
SELECT count(*) AS eval_rows, avg((prediction = cover_type)::INT) AS accuracy,
       avg(-ln(greatest(probabilities[cover_type + 1], 1e-15))) AS log_loss
FROM ({_SCORED})
"""

COVER_REQUEST_SCORES = _classification_sql(
    numeric_lists_sql("cover", 55), "request_id, instance_index"
)
