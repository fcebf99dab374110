"""Batch inference on a text column using an Arrow UDF."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.functions.scalars import unique_column_name
from tabwright.llm.arrays import iter_text_slices
from tabwright.llm.texts import sanitize_text


def with_text_columns(
    documents: DataFrame,
    text_column: str,
    score_fn: Callable[[pa.Array], Mapping[str, np.ndarray]],
    schema_ddl: str,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` by calling ``score_fn`` on size-bounded batches.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    schema = StructType.fromDDL(schema_ddl)

    @F.arrow_udf(schema)
    def score_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(score_fn(texts[rows])))
            for rows in iter_text_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    result_col = unique_column_name("result", documents.columns)
    # Mark the UDF nondeterministic so that a downstream filter on the result does not re-evaluate it.
    scored_df = documents.withColumn(
        result_col, score_udf.asNondeterministic()(sanitize_text(text_column))
    )
    return scored_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)
