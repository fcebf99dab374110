"""Test helpers for comparing DataFrames with each other and with DuckDB results."""

import math
import os
from datetime import datetime

import duckdb
import numpy as np
import pandas as pd

from tabwright.sources.schemas import TABLES
from tabwright.sources.tables import table_path


def run_duckdb(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = table_path(str(data_dir), name)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    assert_same_table(df.toArrow(), run_duckdb(sql, data_dir))


def assert_same_rows(actual, expected):
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(got, wanted), f"{got} != {wanted}"


def collect_sorted_rows(df):
    """Collect the rows as sorted tuples, nulls first."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def get_query_plan(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


def area_under_curve(labels, scores):
    ranks = pd.Series(np.asarray(scores)).rank()
    is_positive = np.asarray(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_binary_scores(pdf, prediction_col="prediction"):
    assert pdf.probability.between(0, 1).all()
    assert (pdf[prediction_col] == (pdf.probability > 0.5)).all()


def assert_class_scores(pdf, num_classes):
    probabilities = np.stack(pdf.probabilities)
    assert probabilities.shape[1] == num_classes and probabilities.min() >= 0
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (pdf.prediction == probabilities.argmax(axis=1)).all()


def check_test_accuracy(pdf, label_col):
    """Return the test split accuracy, asserting that it matches the ``test_accuracy`` column."""
    test_pdf = pdf[pdf.split == "test"]
    accuracy = (test_pdf.prediction == test_pdf[label_col]).mean()
    np.testing.assert_allclose(pdf.test_accuracy, accuracy)
    return accuracy


def _sorted_rows(table):
    """Sort rows by non-double columns first, so rounding errors cannot misalign them."""
    rows = [tuple(row.values()) for row in table.to_pylist()]
    exact_indices = [
        i for i, field in enumerate(table.schema) if "double" not in str(field.type)
    ]
    return sorted(
        rows,
        key=lambda row: (_sort_key([row[i] for i in exact_indices]), _sort_key(row)),
    )


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(got, wanted):
    if isinstance(got, (tuple, list)) and wanted is not None:
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-11)
    if isinstance(got, datetime) and wanted is not None:
        return got.timestamp() == wanted.timestamp()
    return got == wanted
