"""DuckDB reference SQL for the expected wholesale results."""

from tabwright.plans.wholesale.records import FEATURES

_FIELDS = list(enumerate(("channel", *FEATURES), start=1))
_FIELD_CHECKS_SQL = " ".join(
    f"WHEN NOT regexp_full_match(f[{index}], '(-?[0-9]{{1,9}})?') THEN 'invalid {name}'"
    for index, name in _FIELDS
)
_VALIDATED_LINES_SQL = rf"""
SELECT *, list_transform(split(content, ','), lambda v: regexp_replace(v, '^"(.*)"$', '\1')) AS f,
       CASE WHEN len(f) < 8 THEN 'too few fields' WHEN len(f) > 8 THEN 'too many fields'
       {_FIELD_CHECKS_SQL} END AS reason
FROM (SELECT *, regexp_replace(line_text, '^' || chr(65279), '') AS content FROM wholesale_lines)
WHERE content <> '' AND NOT starts_with(content, 'Channel,')
"""
_TYPED_FIELDS_SQL = ", ".join(
    f"try_cast(f[{index}] AS INT) AS {name}" for index, name in _FIELDS
)

WHOLESALE_RECORDS = f"""
SELECT line_id, if(channel = 2, 0, channel) AS label, {", ".join(FEATURES)}
FROM (SELECT line_id, {_TYPED_FIELDS_SQL} FROM ({_VALIDATED_LINES_SQL}) WHERE reason IS NULL)
"""

WHOLESALE_QUARANTINE = f"""
SELECT line_id, file_name, line_text, reason FROM ({_VALIDATED_LINES_SQL}) WHERE reason IS NOT NULL
"""
