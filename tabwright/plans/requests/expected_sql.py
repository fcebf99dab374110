"""DuckDB reference SQL for the request log, including fragments reused by other workloads."""

IS_NUMBER = "kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

REQUEST_LISTS = """
SELECT request_id, endpoint, received_at, body,
       CASE WHEN json_valid(body) THEN json_extract(body, '$.instances') END AS instances
FROM (SELECT DISTINCT request_id, endpoint, received_at, body FROM scoring_requests)
"""

REQUEST_ELEMENTS = f"""
SELECT request_id, endpoint, received_at,
       e.key::INT AS instance_index, e.value AS element, e.type AS kind
FROM (SELECT * FROM ({REQUEST_LISTS}) WHERE json_type(instances) = 'ARRAY'), json_each(instances) e
"""

ELEMENT_MEMBERS = f"""
SELECT request_id, endpoint, instance_index, m.key AS field, m.value, m.type AS kind
FROM (SELECT * FROM ({REQUEST_ELEMENTS}) WHERE kind IN ('OBJECT', 'ARRAY')), json_each(element) m
QUALIFY m.id = max(m.id) OVER (PARTITION BY request_id, instance_index, m.key)
"""

REQUEST_INSTANCES = f"""
WITH members AS (
    {ELEMENT_MEMBERS}
    UNION ALL
    SELECT request_id, endpoint, 0, instance_index::VARCHAR, element, kind
    FROM ({REQUEST_ELEMENTS})
    QUALIFY NOT bool_or(kind IN ('OBJECT', 'ARRAY')) OVER (PARTITION BY request_id)
), unwrapped AS (
    SELECT * EXCLUDE (kind),
           if(kind = 'ARRAY' AND json_array_length(value) = 1, json_extract(value, 0), value) AS v,
    FROM members
)
SELECT request_id, instance_index, field, endpoint,
       CASE WHEN {IS_NUMBER} THEN try_cast(v AS DOUBLE) END AS number_value,
       CASE WHEN kind = 'VARCHAR' THEN json_extract_string(v, '$') END AS text_value
FROM (SELECT *, json_type(v) AS kind FROM unwrapped)
"""

REQUEST_QUARANTINE = f"""
SELECT request_id, endpoint, body,
       CASE WHEN coalesce(body, '') = '' THEN 'body is empty'
            WHEN NOT json_valid(body) THEN 'body is not valid JSON'
            WHEN json_type(instances) IS DISTINCT FROM 'ARRAY' THEN 'body has no list of instances'
            WHEN json_array_length(instances) = 0 THEN 'list of instances is empty'
       END AS reason
FROM ({REQUEST_LISTS})
WHERE reason IS NOT NULL
"""


def numeric_lists_sql(endpoint: str, length: int) -> str:
    """Build SQL selecting an endpoint's instances that are arrays of exactly ``length`` numbers."""
    return f"""
    SELECT request_id, instance_index, list(try_cast(value AS DOUBLE) ORDER BY field::INT) AS x
    FROM ({ELEMENT_MEMBERS})
    SEMI JOIN (SELECT * FROM ({REQUEST_ELEMENTS}) WHERE kind = 'ARRAY')
        USING (request_id, instance_index)
    WHERE endpoint = '{endpoint}'
    GROUP BY request_id, instance_index
    HAVING count(*) = {length} AND bool_and({IS_NUMBER})
    """
