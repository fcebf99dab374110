"""Test the JSON sources on synthetic payloads, many of them deliberately malformed."""

from tabwright.sources import requests
from tests.helpers import get_query_plan, collect_sorted_rows


def create_requests_df(spark, *bodies):
    return spark.createDataFrame(
        list(enumerate(bodies)), "request_id long, body string"
    )


def test_malformed_bodies_report_rejection_reason(spark):
    expected_reasons = {
        None: "body is empty",
        '{"instances": [[1]': "body is not valid JSON",
        '{"instances": [[1]]} and more': "body is not valid JSON",
        '{"Instances": [[1]]}': "body has no list of instances",
        '{"instances": "[[1]]"}': "body has no list of instances",
        '[{"instances": [[1]]}]': "body has no list of instances",
        '{"instances": [[1]], "instances": []}': "list of instances is empty",
    }
    df = create_requests_df(spark, *expected_reasons)
    for parsed_df in (
        requests.unreadable_requests(df),
        requests.parse_named_instances(df, ["x"], ["word"]),
        requests.parse_positional_instances(df, ["x"]),
        requests.parse_flat_instances(df, ["x"], "word"),
    ):
        assert collect_sorted_rows(parsed_df.select("request_id", "reason")) == list(
            enumerate(expected_reasons.values())
        )


def test_named_instances_require_matching_field_name_and_type(spark):
    df = create_requests_df(
        spark,
        '{"instances": [{"x": 1, "x": 2.5, "word": "a", "spare": {}}, {"x": "1", "word": 1},'
        ' {"X": 1, "word": null}, null, [1], {"x": [3], "word": ["b"]}]}',
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            requests.parse_named_instances(df, ["x"], ["word"])
        )
    ] == [
        (0, None, 2.5, "a"),
        (1, None, None, None),
        (2, None, None, None),
        (3, "instance is not an object", None, None),
        (4, "instance is not an object", None, None),
        (5, None, None, None),
    ]
    unwrapped_df = requests.parse_named_instances(
        df, ["x"], ["word"], unwrap_lists=True
    )
    assert collect_sorted_rows(unwrapped_df)[-1] == (0, 5, None, 3.0, "b")


def test_invalid_positional_instance_does_not_affect_other_instances(spark):
    df = create_requests_df(
        spark,
        '{"instances": [[1, "2"], [1], [1, 2], [1, null], [1, true], {}, [1, 2, 3]]}',
    )
    parsed_df = requests.parse_positional_instances(df, ["x", "y"])
    assert collect_sorted_rows(requests.filter_valid_instances(parsed_df)) == [
        (0, 2, 1.0, 2.0)
    ]
    assert parsed_df.count() == 7


def test_flat_list_is_parsed_as_single_instance(spark):
    instance_arrays = [
        '[1, 2, "a"]',
        "[1, 2, 3]",
        '[1, "a"]',
        '[[1, 2, "a"]]',
        '[1, 2, "a", 4]',
    ]
    df = create_requests_df(
        spark, *[f'{{"instances": {values}}}' for values in instance_arrays]
    )
    parsed_df = requests.parse_flat_instances(df, ["x", "y"], "word")
    assert collect_sorted_rows(requests.filter_valid_instances(parsed_df)) == [
        (0, 0, 1.0, 2.0, "a")
    ]


def test_explode_instance_values_handles_all_instance_formats(spark):
    df = create_requests_df(
        spark,
        '{"instances": [5, {"a": [1], "b": "2", "c": [1, 2]}, [null, ["x"]], {}]}',
        '{"instances": [1.5, "USA", false]}',
        '{"instances": [1, []]}',
    )
    assert collect_sorted_rows(requests.explode_instance_values(df)) == [
        (0, 1, "a", 1.0, None),
        (0, 1, "b", None, "2"),
        (0, 1, "c", None, None),
        (0, 2, "0", None, None),
        (0, 2, "1", None, "x"),
        (1, 0, "0", 1.5, None),
        (1, 0, "1", None, "USA"),
        (1, 0, "2", None, None),
    ]


def test_each_body_is_parsed_once(spark):
    parsed_df = requests.filter_valid_instances(
        requests.parse_named_instances(
            create_requests_df(spark, "{}"), ["x", "y"], ["word"]
        )
    )
    assert get_query_plan(parsed_df).count("parseJson") == 1
