"""DuckDB reference queries for the exact expected fuel results."""

from tabwright.ml.expected_sql import linear_scores_sql
from tabwright.operators.expected_sql import (
    cells,
    correlations,
    histograms_sql,
    pair_counts_sql,
    summary,
)
from tabwright.plans.fuel.queries import PLOTTED_COLUMNS
from tabwright.plans.fuel.records import FEATURES, FIELD_TYPES, MEASURES
from tabwright.plans.requests.expected_sql import IS_NUMBER, REQUEST_ELEMENTS

_PATTERNS = {"int": r"\?|[0-9]{1,9}", "double": r"\?|-?[0-9]{1,9}(\.[0-9]*)?"}
_FIELD_CHECKS = " ".join(
    f"WHEN NOT regexp_full_match(f[{index}], '{_PATTERNS[data_type]}') THEN 'invalid {name}'"
    for index, (name, data_type) in enumerate(FIELD_TYPES.items(), start=1)
)
_VALIDATED_LINES = f"""
SELECT *, CASE WHEN len(f) < 8 THEN 'too few fields' WHEN len(f) > 8 THEN 'too many fields'
          {_FIELD_CHECKS} END AS reason
FROM (SELECT *, regexp_extract_all(split_part(line_text, chr(9), 1), '[^ ]+') AS f FROM fuel_lines)
WHERE len(f) > 0
"""
_TYPED_FIELDS = ", ".join(
    f"try_cast(f[{index}] AS {data_type}) AS {name}"
    for index, (name, data_type) in enumerate(FIELD_TYPES.items(), start=1)
)

FUEL_RECORDS = (
    f"SELECT line_id, {_TYPED_FIELDS} FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"
)
FUEL_QUARANTINE = (
    f"SELECT * EXCLUDE (f) FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"
)
FUEL_SUMMARY = summary(FUEL_RECORDS, list(FIELD_TYPES))
FUEL_CORRELATIONS = correlations(FUEL_RECORDS, list(FIELD_TYPES))
FUEL_PAIR_COUNTS = pair_counts_sql(FUEL_RECORDS, PLOTTED_COLUMNS)

FUEL_DENSITY = f"""
WITH present AS (SELECT * FROM ({cells(FUEL_RECORDS, PLOTTED_COLUMNS)}) WHERE v IS NOT NULL),
kernels AS (
    SELECT feature, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
    FROM present GROUP BY feature HAVING lo < hi
),
grid AS (SELECT *, lo - 3 * h + k * (hi - lo + 6 * h) / 199 AS x FROM kernels, range(200) t(k))
SELECT feature, k::INT AS point, x, if(raw < 1e-12, 0, raw) AS density
FROM (
    SELECT feature, k, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS raw
    FROM grid JOIN present USING (feature) GROUP BY ALL
)
"""

_CARS = f"""
SELECT *, (origin = 1)::INT AS usa, (origin = 2)::INT AS europe, (origin = 3)::INT AS japan
FROM ({FUEL_RECORDS}) WHERE COLUMNS(*) IS NOT NULL
"""

VALIDATION_TAIL_SPLIT = f"""
SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS position,
       position >= count(*) OVER () * 4 // 5 AS is_validation
FROM ({_CARS})
"""

FUEL_REGRESSION_ERRORS = " UNION ALL ".join(f"""
    SELECT '{model_name}' AS model_name, count(*) AS eval_rows, avg(abs(logit - mpg)) AS mae,
           avg(pow(logit - mpg, 2)) AS mse
    FROM ({linear_scores_sql(_CARS, model_name, MEASURES)})
    """ for model_name in ("fuel_horsepower", "fuel_linear"))

_RESIDUALS = f"SELECT logit - mpg AS error FROM ({linear_scores_sql(_CARS, 'fuel_linear', MEASURES)})"
FUEL_RESIDUAL_HISTOGRAM = f"""
SELECT * EXCLUDE (feature) FROM ({histograms_sql(_RESIDUALS, ["error"], 25)})
"""

_REQUEST_MEASURES = ", ".join(
    f"max(try_cast(element AS DOUBLE)) FILTER (instance_index = {index}) AS {name}"
    for index, name in enumerate(MEASURES)
)
_STANDARDIZED_EXPRS = ", ".join(
    f"""coalesce(({name} - (SELECT avg({name}) FROM cars))
        / nullif((SELECT stddev_samp({name}) FROM cars), 0), 0) AS {name}"""
    for name in FEATURES
)
_REQUESTED_CARS = f"""
WITH cars AS MATERIALIZED ({_CARS})
SELECT request_id, {_STANDARDIZED_EXPRS}
FROM (
    SELECT request_id, {_REQUEST_MEASURES},
           max(element ->> '$') FILTER (instance_index = 6) AS region, (region = 'USA')::INT AS usa,
           (region = 'Europe')::INT AS europe, (region = 'Japan')::INT AS japan
    FROM ({REQUEST_ELEMENTS}) WHERE endpoint = 'fuel' GROUP BY request_id
    HAVING count(*) = 7 AND bool_and(if(instance_index < 6, {IS_NUMBER}, kind = 'VARCHAR'))
)
"""
FUEL_REQUEST_SCORES = f"""
SELECT request_id, logit AS predicted_mpg FROM ({linear_scores_sql(_REQUESTED_CARS, "fuel", FEATURES)})
"""

_STANDARDIZED_CARS = f"""
WITH cars AS MATERIALIZED ({_CARS})
SELECT line_id, {_STANDARDIZED_EXPRS}
FROM (
    SELECT *, (origin = 1)::INT AS usa, (origin = 2)::INT AS europe, (origin = 3)::INT AS japan
    FROM (SELECT * EXCLUDE (mpg) FROM ({FUEL_RECORDS})) WHERE COLUMNS(*) IS NOT NULL
)
"""
STANDARDIZED_CAR_SCORES = f"""
SELECT line_id, [{", ".join(FEATURES)}] AS features, logit AS predicted_mpg
FROM ({linear_scores_sql(_STANDARDIZED_CARS, "fuel", FEATURES)})
"""
