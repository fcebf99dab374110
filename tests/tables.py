"""Helpers for building modified copies of the sample tables with synthetic data quality issues."""

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tabwright.sources.schemas import TABLES
from tabwright.sources.tables import table_path

NON_NULLABLE_COLUMNS = {
    *(
        "shard_date",
        "fullvisitorid",
        "visitid",
        "visit_date",
        "id",
        "sample_id",
        "record_id",
    ),
    *("request_id", "endpoint", "received_at", "logged_at", "trial_id", "study_id"),
    *("line_id", "line_text", "file_name", "uri", "file_bytes"),
}
TABLES_WITHOUT_KEY = {"app_events", "web_sessions", "scoring_requests"}
EXTREME_VALUES = {
    "event_timestamp": [0, -1, 4_102_444_800_000_000],
    "elevation": [2**31 - 1],
    "vertical_distance_to_hydrology": [-(2**31), 2**31 - 1],
    "cover_type": [0, 8, -1],
    "mean_area": [math.inf, -math.inf, math.nan, -1.0],
    "diagnosis": [2],
    "species": ["", " ", "Ashbrow "],
    "bill_length_mm": [math.nan, math.inf],
}


def read_table(data_dir, name):
    return pq.read_table(table_path(data_dir, name))


def copy_tables(source_dir, target_dir, transform):
    """Copy every table, applying ``transform(name, table)`` to all but the model weights."""
    for name in TABLES:
        table = read_table(source_dir, name)
        transformed = table if name == "model_weights" else transform(name, table)
        pq.write_table(transformed, table_path(str(target_dir), name))
    return str(target_dir)


def damaged(name, table):
    """Inject extreme values, and add nulls to nullable columns.

    Tables without a key also get duplicates and skew: one row makes up about a third of the output.
    """
    rng = np.random.default_rng(11)
    num_rows = table.num_rows
    for column_index, column in enumerate(table.column_names):
        if column in EXTREME_VALUES:
            values = table[column].to_pylist()
            for value in EXTREME_VALUES[column] * 2:
                values[rng.integers(num_rows)] = value
            table = table.set_column(
                column_index, column, pa.array(values, table[column].type)
            )
        if column not in NON_NULLABLE_COLUMNS:
            masked_indices = pa.array(
                np.arange(num_rows), mask=rng.random(num_rows) < 0.4 / table.num_columns
            )
            table = table.set_column(
                column_index, column, table[column].take(masked_indices)
            )
    if name not in TABLES_WITHOUT_KEY:
        return table
    row_indices = np.concatenate(
        [
            np.arange(num_rows),
            np.arange(0, num_rows, 9),
            np.full(num_rows // 2, num_rows // 2),
        ]
    )
    return table.take(rng.permutation(row_indices))


def write_incremental_files(source_dir, name, target_dir, num_files):
    """Write a table as shuffled files with overlapping rows, yielding the index after each file."""
    table = read_table(source_dir, name)
    shuffled_indices = np.random.default_rng(2).permutation(table.num_rows)
    os.makedirs(target_dir)
    for file_index, row_indices in enumerate(
        np.array_split(shuffled_indices, num_files)
    ):
        duplicate_indices = shuffled_indices[: table.num_rows // 10]
        pq.write_table(
            table.take(np.concatenate([row_indices, duplicate_indices])),
            f"{target_dir}/{file_index}.parquet",
        )
        yield file_index
