"""Property-based tests on synthetic input: CSV round trips and JSON parsing against ``json``."""

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tabwright.runtime import create_local_dataframe
from tabwright.sources.requests import explode_instance_values
from tabwright.sources.text_files import read_csv, write_csv
from tests.helpers import collect_sorted_rows

few_large_examples = settings(
    max_examples=6,
    derandomize=True,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def json_arrays(elements):
    return st.lists(elements, max_size=3).map(lambda items: f"[{' ,'.join(items)}]")


def json_objects(values):
    """Generate JSON objects from a small key set so duplicate keys occur, including escaped forms."""
    keys = st.sampled_from(['"a"', '"\\u0061"', '"A"', '""', '"a.b"', '"é"', '"0"'])
    members = st.lists(st.tuples(keys, values).map(":\n".join), max_size=4)
    return members.map(lambda items: "{" + ",".join(items) + "}")


SCALARS = st.builds(
    json.dumps,
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e300, 1e300)
    | st.text(max_size=4),
    ensure_ascii=st.booleans(),
)
VALUES = st.recursive(
    SCALARS,
    lambda children: json_arrays(children) | json_objects(children),
    max_leaves=6,
)
BODIES = st.builds(
    lambda instances, truncate_at: f'{{"instances": {instances}}}'[:truncate_at],
    json_arrays(VALUES),
    st.sampled_from([None] * 9 + [-1]),
)


def reference_instance_values(body):
    try:
        elements = json.loads(body)["instances"]
    except ValueError:
        return
    nested = [
        (i, element)
        for i, element in enumerate(elements)
        if type(element) in (dict, list)
    ]
    for index, instance in nested or [(0, elements)]:
        for field, value in (
            instance.items() if type(instance) is dict else enumerate(instance)
        ):
            value = value[0] if type(value) is list and len(value) == 1 else value
            numeric_value = float(value) if type(value) in (int, float) else None
            yield index, str(field), numeric_value, (
                value if type(value) is str else None
            )


@few_large_examples
@given(bodies=st.lists(BODIES, min_size=60, max_size=60))
def test_explode_instance_values_matches_python_json_parser(spark, bodies):
    df = create_local_dataframe(
        spark, enumerate(bodies), "request_id long, body string"
    )
    expected = [
        (i, *value)
        for i, body in enumerate(bodies)
        for value in reference_instance_values(body)
    ]
    assert collect_sorted_rows(explode_instance_values(df)) == sorted(expected)


@few_large_examples
@given(
    texts=st.lists(
        st.none() | st.text(',"\\\n\r\t #\0aé\N{BYTE ORDER MARK}'), min_size=200
    )
)
def test_csv_round_trip_preserves_special_characters(spark, tmp_path_factory, texts):
    rows = [(i, text, text) for i, text in enumerate(texts)]
    df = create_local_dataframe(spark, rows, "number int, middle string, last string")
    path = str(tmp_path_factory.mktemp("csv"))
    write_csv(df, path, header=False)
    assert collect_sorted_rows(read_csv(spark, path, df.schema, header=False)) == rows
