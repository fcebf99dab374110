"""Prediction requests: JSON bodies of the form ``{"instances": [...]}``, as typed rows.

Every reader works on tables and streams alike and keeps the request's other columns. Whatever
cannot be read still gives a row, with a ``reason``; for good rows that column is null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.json_values import (
    as_json_array,
    json_number,
    as_json_object,
    json_text,
    unwrapped,
    with_parsed_json,
)
from tabwright.functions.scalars import evaluate_once, collection_literal, quoted


def filter_valid_instances(instances: DataFrame) -> DataFrame:
    return instances.filter(F.col("reason").isNull()).drop("reason")


def parse_named_instances(
    requests: DataFrame,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    unwrap_lists: bool = False,
) -> DataFrame:
    """Return one row per ``{"name": value, ...}`` instance. Missing or mistyped values are null.

    If ``unwrap_lists`` is set, single-element lists are replaced by their element.
    """

    def extract_values(
        names: Sequence[str], convert: Callable[[Column], Column]
    ) -> Column:
        values = F.transform(
            collection_literal(list(names), "array<string>"),
            lambda n: F.col("members")[n],
        )
        return F.transform(
            F.transform(values, unwrapped) if unwrap_lists else values, convert
        )

    parsed = (
        _explode_instances(requests)
        .withColumn("members", as_json_object(F.col("element")))
        .withColumns(
            {
                "numbers": extract_values(numeric_cols, json_number),
                "texts": extract_values(text_cols, json_text),
            }
        )
    )
    reason = _coalesce_reject_reason(
        F.col("members").isNull(), "instance is not an object"
    )
    values = [
        *_array_to_columns("numbers", numeric_cols),
        *_array_to_columns("texts", text_cols),
    ]
    return parsed.select(
        *_get_metadata_columns(requests), "instance_index", reason, *values
    )


def parse_positional_instances(
    requests: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Return one row per ``[1.5, 2, ...]`` instance, requiring exactly one number per column."""
    parsed = _explode_instances(requests).withColumn(
        "numbers", F.transform(as_json_array(F.col("element")), json_number)
    )
    is_valid = (F.size("numbers") == len(numeric_cols)) & F.forall(
        "numbers", lambda n: n.isNotNull()
    )
    reason = _coalesce_reject_reason(
        ~is_valid.eqNullSafe(True), f"instance is not {len(numeric_cols)} numbers"
    )
    values = _array_to_columns("numbers", numeric_cols)
    return parsed.select(
        *_get_metadata_columns(requests), "instance_index", reason, *values
    )


def parse_flat_instances(
    requests: DataFrame, numeric_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Parse each request's list as one instance: a number per numeric column, then a string."""
    parsed = _parse_instance_lists(requests).withColumns(
        {
            "numbers": F.transform(
                F.slice("elements", 1, len(numeric_cols)), json_number
            ),
            text_col: json_text(F.get("elements", len(numeric_cols))),
        }
    )
    is_valid = (
        (F.size("elements") == len(numeric_cols) + 1)
        & F.forall("numbers", lambda number: number.isNotNull())
        & F.col(text_col).isNotNull()
    )
    reason = _coalesce_reject_reason(
        ~is_valid.eqNullSafe(True),
        f"list is not {len(numeric_cols)} numbers and a text",
    )
    values = [*_array_to_columns("numbers", numeric_cols), text_col]
    return parsed.select(
        *_get_metadata_columns(requests),
        F.lit(0).alias("instance_index"),
        reason,
        *values,
    )


def explode_instance_values(requests: DataFrame) -> DataFrame:
    """Explode requests of any layout into one row per value of each parseable instance.

    ``field`` holds the value's name or index, and ``number_value`` or ``text_value`` the value.
    """
    is_nested = F.exists("elements", lambda element: _fields(element).isNotNull())
    single_instance = F.array(F.to_variant_object("elements"))
    instances = _parse_instance_lists(requests).select(
        *_get_metadata_columns(requests),
        F.posexplode(
            F.when(is_nested, F.col("elements")).otherwise(single_instance)
        ).alias("instance_index", "element"),
    )
    passthrough_cols = [*_get_metadata_columns(requests), "instance_index"]
    return (
        instances.select(
            *passthrough_cols,
            F.inline(_fields(F.col("element"))).alias("field", "value"),
        )
        .withColumn("value", unwrapped(F.col("value")))
        .select(
            *passthrough_cols,
            "field",
            json_number(F.col("value")).alias("number_value"),
            json_text(F.col("value")).alias("text_value"),
        )
    )


def unreadable_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose body yields no instances, each with a rejection ``reason``."""
    validated = _parse_instance_lists(requests).select(*requests.columns, "reason")
    return validated.filter(F.col("reason").isNotNull())


def _parse_instance_lists(requests: DataFrame) -> DataFrame:
    """Parse the body's instance list into ``elements``, setting ``reason`` if there are none."""
    with_elements = with_parsed_json(requests, "body", "document").withColumn(
        "elements", F.try_variant_get("document", "$.instances", "array<variant>")
    )
    reason = (
        F.when(F.coalesce("body", F.lit("")) == "", "body is empty")
        .when(F.col("document").isNull(), "body is not valid JSON")
        .when(F.col("elements").isNull(), "body has no list of instances")
        .when(F.size("elements") == 0, "list of instances is empty")
    )
    parsed_cols = evaluate_once(elements=F.col("elements"), reason=reason)
    return with_elements.select(*requests.columns, parsed_cols)


def _explode_instances(requests: DataFrame) -> DataFrame:
    exploded = F.posexplode_outer("elements").alias("instance_index", "element")
    return _parse_instance_lists(requests).select(
        *_get_metadata_columns(requests), "reason", exploded
    )


def _get_metadata_columns(requests: DataFrame) -> list[str]:
    return [name for name in requests.columns if name != "body"]


def _coalesce_reject_reason(is_invalid: Column, reason: str) -> Column:
    return F.coalesce("reason", F.when(is_invalid, reason)).alias("reason")


def _array_to_columns(array_col: str, names: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"get({array_col}, {i}) AS {quoted(name)}")
        for i, name in enumerate(names)
    ]


def _fields(instance: Column) -> Column:
    """Return the (key, value) entries of a JSON object or array (keyed by index), else null."""
    array_entries = F.transform(
        as_json_array(instance),
        lambda value, index: F.struct(
            index.cast("string").alias("key"), value.alias("value")
        ),
    )
    return F.coalesce(F.map_entries(as_json_object(instance)), array_entries)
