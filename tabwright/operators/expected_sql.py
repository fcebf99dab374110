"""DuckDB SQL reference implementations of the profiling operators, over any input ``query``."""

from collections.abc import Sequence


def cells(query: str, columns: Sequence[str]) -> str:
    """Unpivot to one row per ``rid`` and ``feature``, with column index ``place`` and value ``v``.

    An all-null row 0 is added so that every column appears even when the input is empty.
    """
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""
    SELECT rid, unnest({list(columns)}) AS feature, unnest(range({len(columns)})) AS place,
           unnest([{values}]) AS v
    FROM (SELECT row_number() OVER () AS rid, * FROM ({query}) UNION ALL BY NAME SELECT 0 AS rid)
    """


def summary(query: str, columns: Sequence[str]) -> str:
    return f"""
    SELECT feature AS column_name, count(*) - 1 - count(v) AS null_count, count(v) AS value_count,
           avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
           quantile_cont(v, 0.25) AS q25, median(v) AS q50, quantile_cont(v, 0.75) AS q75,
           max(v) AS max_value,
           CASE WHEN count(v) >= 3 THEN if(min(v) = max(v), 0, skewness(v)) END AS skewness
    FROM ({cells(query, columns)}) GROUP BY feature
    """


def box_stats(query: str, columns: Sequence[str]) -> str:
    return f"""
    WITH present AS (SELECT * FROM ({cells(query, columns)}) WHERE v IS NOT NULL),
    boxes AS (
        SELECT feature, quantile_cont(v, 0.25) AS q25, median(v) AS q50,
               quantile_cont(v, 0.75) AS q75
        FROM present GROUP BY feature
    )
    SELECT feature, q25, q50, q75, min(v) FILTER (inside) AS lower_whisker,
           max(v) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outlier_count
    FROM (
        SELECT *, v BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
        FROM present JOIN boxes USING (feature)
    ) GROUP BY ALL
    """


def binned_values_sql(query: str, columns: Sequence[str], bins: int) -> str:
    return f"""
    SELECT *, if(v = hi, {bins - 1}, floor({bins} * (v - lo) / (hi - lo)))::INT AS bin
    FROM (
        SELECT *, min(v) OVER (PARTITION BY feature) AS lo, max(v) OVER (PARTITION BY feature) AS hi
        FROM ({cells(query, columns)}) WHERE v IS NOT NULL
    )
    """


def histograms_sql(query: str, columns: Sequence[str], bins: int = 10) -> str:
    return f"""
    WITH binned AS ({binned_values_sql(query, columns, bins)}),
    layout AS (
        SELECT *, unnest(range({bins}))::INT AS bin
        FROM (SELECT DISTINCT feature, lo, hi FROM binned)
    )
    SELECT feature, bin, lo + bin * (hi - lo) / {bins} AS lower_edge,
           lo + (bin + 1) * (hi - lo) / {bins} AS upper_edge, count(v) AS row_count
    FROM layout LEFT JOIN binned USING (feature, bin, lo, hi) GROUP BY ALL
    """


def pair_counts_sql(query: str, columns: Sequence[str], bins: int = 10) -> str:
    return f"""
    WITH binned AS MATERIALIZED ({binned_values_sql(query, columns, bins)})
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.bin AS bin_a, b.bin AS bin_b,
           count(*) AS row_count
    FROM binned a JOIN binned b ON a.rid = b.rid AND a.place < b.place GROUP BY ALL
    """


def correlations(query: str, columns: Sequence[str]) -> str:
    return f"""
    WITH cells AS MATERIALIZED ({cells(query, columns)})
    SELECT a.feature AS column_a, b.feature AS column_b, count(a.v + b.v) AS pair_count,
           if(isnan(corr(a.v, b.v)), NULL, corr(a.v, b.v)) AS correlation
    FROM cells a JOIN cells b USING (rid) GROUP BY a.feature, b.feature
    """
