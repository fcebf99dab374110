import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tabwright.functions import json_values, probability, randomness, scalars, times


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_flag_is_zero_for_null_condition(spark):
    conditions = [F.lit(True), F.lit(False), F.lit(None).cast("boolean")]
    assert evaluate(spark, *map(scalars.flag, conditions)) == (1, 0, 0)


def test_non_finite_values_become_null(spark):
    values = [(1.5,), (None,), (math.nan,), (math.inf,), (-math.inf,)]
    df = spark.createDataFrame(values, "`odd.name` double").select(
        scalars.finite("odd.name")
    )
    assert [row[0] for row in df.collect()] == [1.5, None, None, None, None]


def test_bucket_lower_bounds_are_exclusive(spark):
    thresholds = [(0.9, "high"), (0.5, "middle")]
    buckets = [
        scalars.bucket_by_thresholds(F.lit(value), thresholds, "low")
        for value in (0.91, 0.9, 0.5, None)
    ]
    assert evaluate(spark, *buckets) == ("high", "middle", "low", "low")


def test_recode_nulls_or_preserves_unmapped_values(spark):
    default_cols = [scalars.recode(F.lit(code), {2: 0}) for code in (2, 3)]
    keep_other_cols = [
        scalars.recode(F.lit(code), {2: 0}, keep_other=True) for code in (2, 3, None)
    ]
    assert evaluate(spark, *default_cols, *keep_other_cols) == (0, None, 0, 3, None)


def test_from_millionths_rounds_half_away_from_zero(spark):
    amounts = [
        scalars.from_millionths(F.lit(n)) for n in (1_005_000, -1_005_000, 1_004_999)
    ]
    assert evaluate(spark, *amounts) == (1.01, -1.01, 1.0)


def test_numeric_and_string_literals_round_trip(spark):
    numbers = [0.1, -1e-300, 1.7e308, math.inf]
    assert evaluate(
        spark, *[F.expr(scalars.sql_double_literal(n)) for n in numbers]
    ) == tuple(numbers)
    mapping = {"it's": 1.0, 'a "b"\\': 2.0, "": 3.0, "霧": 4.0}
    assert evaluate(
        spark, scalars.collection_literal(mapping, "map<string,double>")
    ) == (mapping,)


@pytest.mark.parametrize(
    "moment, parts",
    [
        (datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC), (2, 60, 5)),
        (datetime(2023, 12, 31, 0, 0, 0, tzinfo=UTC), (12, 365, 1)),
        (datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC), (12, 365, 4)),
    ],
)
def test_calendar_parts_are_in_utc(spark, moment, parts):
    micros = F.lit(int(moment.timestamp()) * 1_000_000).cast("bigint")
    assert evaluate(spark, *times.calendar_parts(micros)) == parts


def test_probabilities_are_finite_for_extreme_logits(spark):
    probabilities = [probability.sigmoid(F.lit(logit)) for logit in (-1e6, 0.0, 1e6)]
    assert evaluate(spark, *probabilities) == (0, 0.5, 1)
    assert evaluate(spark, probability.softmax(F.lit([1e6, 1e6, -1e6]))) == (
        [0.5, 0.5, 0.0],
    )
    (loss,) = evaluate(spark, probability.logit_log_loss(F.lit(0), F.lit(1e6)))
    assert loss == pytest.approx(-math.log(1e-15))


def test_argmax_returns_first_index_on_ties(spark):
    assert evaluate(spark, probability.argmax(F.lit([0.2, 0.4, 0.4]))) == (1,)


def test_random_values_are_uniform_and_uncorrelated_across_seeds(spark):
    a, b = (randomness.uniform(["id"], seed) for seed in (1, 2))
    minimum, maximum, mean, correlation = (
        spark.range(50_000).agg(F.min(a), F.max(a), F.avg(a), F.corr(a, b)).first()
    )
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlation == pytest.approx(0, abs=0.02)


def test_seeded_hash_depends_on_null_position(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    assert df.select(randomness.seeded_hash(["x", "y"], 1)).distinct().count() == 2


def test_bootstrap_counts_follow_poisson_distribution(spark):
    counts = dict(
        spark.range(50_000)
        .groupBy(randomness.bootstrap_count(["id"], 3))
        .count()
        .collect()
    )
    for k in range(4):
        assert counts[k] / 50_000 == pytest.approx(
            math.exp(-1) / math.factorial(k), abs=0.01
        )


def test_json_parsing_requires_single_well_formed_value(spark):
    valid = ['{"a": 1}', ' {"a":\n1} ', "3", "null", '{"a": 1, "a": 2}']
    # Synthetic malformed inputs that lenient parsers accept.
    invalid = [
        "",
        "ping",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        "{'a': 1}",
    ]
    invalid += ['{"a": NaN}', '{"a": 01}', '{"a": [1,]}', None]
    df = spark.createDataFrame([(text,) for text in valid + invalid], "text string")
    parsed_df = json_values.with_parsed_json(df, "text", "value").filter(
        "value IS NOT NULL"
    )
    assert {row.text for row in parsed_df.collect()} == set(valid)


def test_json_values_preserve_types(spark):
    expected = {
        "7": (7.0, None),
        "-2.5e2": (-250.0, None),
        "0.1": (0.1, None),
        "12345678901234567890123": (1.2345678901234568e22, None),
        '"7"': (None, "7"),
        '"caf\\u00e9"': (None, "café"),
        "[7]": (7.0, None),
        '["x"]': (None, "x"),
        **dict.fromkeys(
            ["true", "null", "[]", "[7, null]", "[[7]]", '{"a": 7}'], (None, None)
        ),
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    value = json_values.unwrapped(F.col("value"))
    typed_df = json_values.with_parsed_json(df, "text", "value").select(
        "text", json_values.json_number(value), json_values.json_text(value)
    )
    assert {
        text: (number, string) for text, number, string in typed_df.collect()
    } == expected
