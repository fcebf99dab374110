"""DuckDB reference queries for the exact churn results."""

from tabwright.ml.expected_sql import linear_scores_sql, linear_terms_sql
from tabwright.operators.expected_sql import summary
from tabwright.plans.churn.users import COUNTED_EVENTS, SERVED_FEATURES
from tabwright.plans.requests.expected_sql import (
    ELEMENT_MEMBERS,
    IS_NUMBER,
    REQUEST_ELEMENTS,
)

_NUMERIC_FEATURES = SERVED_FEATURES.numeric
_CATEGORICAL_FEATURES = SERVED_FEATURES.categorical
_ENGAGEMENTS = """
SELECT * FROM app_events
WHERE event_name = 'user_engagement' AND user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
"""

EVENT_LOG_OVERVIEW = """
SELECT count(DISTINCT user_pseudo_id) AS count_distinct_users,
       count(event_timestamp) AS count_events
FROM app_events
"""

EVENT_NAME_COUNTS = """
SELECT event_name, count(*) AS event_count, count(*) / sum(count(*)) OVER () AS share
FROM app_events WHERE event_name IS NOT NULL GROUP BY event_name
"""

USER_LIFECYCLE = f"""
SELECT user_pseudo_id, t0 AS user_first_engagement, t1 AS user_last_engagement,
       month(make_timestamp(t0))::INT AS month, dayofyear(make_timestamp(t0))::INT AS julianday,
       dayofweek(make_timestamp(t0))::INT + 1 AS dayofweek,
       t0 + 86400000000 AS ts_24hr_after_first_engagement,
       (t1 < t0 + 86400000000)::INT AS churned, (t1 <= t0 + 600000000)::INT AS bounced
FROM (
    SELECT user_pseudo_id, min(event_timestamp) AS t0, max(event_timestamp) AS t1
    FROM ({_ENGAGEMENTS}) GROUP BY user_pseudo_id
)
"""

USER_DEMOGRAPHICS = f"""
SELECT user_pseudo_id, geo.country, device.operating_system, device.language
FROM ({_ENGAGEMENTS})
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_pseudo_id
    ORDER BY event_timestamp DESC, geo.country, device.operating_system, device.language
)
"""

CURRENT_USERS = f"""
SELECT * EXCLUDE (month, julianday, dayofweek, ts_24hr_after_first_engagement)
FROM ({USER_LIFECYCLE}) JOIN ({USER_DEMOGRAPHICS}) USING (user_pseudo_id)
"""

CHURN_BREAKDOWN = f"""
SELECT bounced, churned, count(*) AS count_users FROM ({USER_LIFECYCLE}) GROUP BY ALL
"""

CHURN_RATE = f"""
SELECT count(*) AS count_users, count(*) FILTER (churned = 1) AS count_churned,
       avg(churned) AS churn_rate
FROM ({USER_LIFECYCLE}) WHERE bounced = 0
"""

_EVENT_COUNT_EXPRS = ", ".join(
    f"count(*) FILTER (event_name = '{n}') AS cnt_{n}" for n in COUNTED_EVENTS
)
FIRST_DAY_BEHAVIOR = f"""
SELECT user_pseudo_id, {_EVENT_COUNT_EXPRS}
FROM app_events JOIN ({USER_LIFECYCLE}) USING (user_pseudo_id)
WHERE event_timestamp <= ts_24hr_after_first_engagement GROUP BY user_pseudo_id
"""

CHURN_TRAINING_SET = f"""
SELECT d.*, b.* EXCLUDE (user_pseudo_id),
       user_first_engagement, month, julianday, dayofweek, churned
FROM ({USER_LIFECYCLE})
JOIN ({USER_DEMOGRAPHICS}) d USING (user_pseudo_id)
JOIN ({FIRST_DAY_BEHAVIOR}) b USING (user_pseudo_id)
WHERE bounced = 0
"""

CHURN_FEATURE_SUMMARY = summary(CHURN_TRAINING_SET, _NUMERIC_FEATURES)

_SCORED_USERS = linear_scores_sql(
    CHURN_TRAINING_SET, "churn", _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
)
CHURN_BATCH_SCORES = f"""
SELECT user_pseudo_id, churned, logit, probability, (logit > 0)::INT AS predicted_churned
FROM ({_SCORED_USERS})
"""

CHURN_BY_COUNTRY = f"""
SELECT country, count(*) AS count_users, count(*) FILTER (churned = 1) AS count_churned,
       count(*) FILTER (logit > 0) AS count_predicted, sum(probability) AS expected_churned
FROM ({_SCORED_USERS}) GROUP BY country
"""

_TRAINING_ATTRIBUTIONS = f"""
WITH users AS MATERIALIZED (SELECT user_pseudo_id AS rid, * FROM ({CHURN_TRAINING_SET}))
SELECT feature, centre, avg(abs(term - centre)) AS importance,
       importance / nullif(sum(importance) OVER (), 0) AS share
FROM (
    SELECT *, avg(term) OVER (PARTITION BY feature) AS centre
    FROM ({linear_terms_sql("users", "churn", _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)})
) GROUP BY feature, centre
"""
CHURN_FEATURE_IMPORTANCE = (
    f"SELECT feature, importance, share FROM ({_TRAINING_ATTRIBUTIONS})"
)

_REQUEST_FIELDS = ", ".join(
    [
        *(
            f"max(try_cast(value AS DOUBLE)) FILTER (field = '{name}' AND m.{IS_NUMBER}) AS {name}"
            for name in _NUMERIC_FEATURES
        ),
        *(
            f"max(value ->> '$') FILTER (field = '{name}' AND m.kind = 'VARCHAR') AS {name}"
            for name in ("user_pseudo_id", *_CATEGORICAL_FEATURES)
        ),
    ]
)
_INSTANCES = f"""
SELECT request_id, instance_index,
       to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS window_start, {_REQUEST_FIELDS}
FROM ({REQUEST_ELEMENTS}) e LEFT JOIN ({ELEMENT_MEMBERS}) m USING (request_id, instance_index)
WHERE e.endpoint = 'churn' AND e.kind = 'OBJECT' GROUP BY ALL
"""

CHURN_REQUEST_SCORES = f"""
SELECT request_id, instance_index, user_pseudo_id, logit, probability,
       (logit > 0)::INT AS predicted_churned
FROM ({linear_scores_sql(_INSTANCES, "churn", _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)})
"""

# Training rows are binned together with request instances and marked by a null window_start.
_ALL_BINS = f"""
WITH training AS MATERIALIZED ({CHURN_TRAINING_SET}),
ranked AS (
    SELECT cnt_user_engagement AS v, count(*) OVER (ORDER BY v) AS through, count(*) OVER () AS n
    FROM training
),
cuts AS (
    SELECT DISTINCT min(v) AS cut FROM ranked, range(1, 10) t(k) WHERE through * 10 >= k * n
    GROUP BY k
),
observed AS (
    SELECT window_start, country, cnt_user_engagement AS v FROM ({_INSTANCES})
    UNION ALL SELECT NULL, country, cnt_user_engagement FROM training
)
SELECT window_start, feature, bin, count(*) AS instance_count,
       count(*) / sum(count(*)) OVER (PARTITION BY window_start, feature) AS part
FROM (
    SELECT window_start, 'country' AS feature,
           CASE WHEN country IS NULL THEN 'missing'
                WHEN country IN (SELECT country FROM training) THEN '=' || country
                ELSE 'other' END AS bin
    FROM observed
    UNION ALL
    SELECT window_start, 'cnt_user_engagement',
           if(v IS NULL, 'missing', (SELECT count(*) FROM cuts WHERE cut < v)::VARCHAR)
    FROM observed
) GROUP BY window_start, feature, bin
"""
HOURLY_FEATURE_PROFILE = f"""
SELECT * EXCLUDE (part) FROM ({_ALL_BINS}) WHERE window_start IS NOT NULL
"""

_ALERT_EXPR = "coalesce(distance > 0.001, false) AS alert"


def _distances_sql(baseline_predicate: str) -> str:
    return f"""
    WITH bins AS MATERIALIZED ({_ALL_BINS}),
    hours AS (
        SELECT window_start, feature, sum(instance_count)::BIGINT AS instance_count
        FROM bins WHERE window_start IS NOT NULL GROUP BY ALL
    ),
    pairs AS (
        SELECT h.*, bin,
               coalesce(sum(part) FILTER (b.window_start = h.window_start), 0) AS p,
               coalesce(sum(part) FILTER (b.window_start {baseline_predicate}), 0) AS q
        FROM hours h JOIN bins b USING (feature) GROUP BY ALL
    )
    SELECT window_start, feature, instance_count,
           CASE WHEN sum(q) = 0 THEN NULL
                WHEN feature = 'country' THEN max(abs(p - q))
                ELSE sum(if(p > 0, p * log2(2 * p / (p + q)), 0)
                       + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2
           END AS distance, {_ALERT_EXPR}
    FROM pairs GROUP BY window_start, feature, instance_count
    """


FEATURE_SKEW = _distances_sql("IS NULL")
FEATURE_DRIFT = _distances_sql("= h.window_start - INTERVAL 1 HOUR")

_HOURLY_SHARES = f"""
WITH served AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({_INSTANCES})),
sizes AS (
    SELECT window_start, feature, t.share AS trained, count(*) AS instance_count,
           avg(abs(term - centre)) AS size
    FROM ({linear_terms_sql("served", "churn", _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)})
    JOIN served USING (rid) LEFT JOIN ({_TRAINING_ATTRIBUTIONS}) t USING (feature) GROUP BY ALL
)
SELECT * FROM (
    SELECT *, size / nullif(sum(size) OVER (PARTITION BY window_start), 0) AS share FROM sizes
) WHERE feature IN ('country', 'cnt_user_engagement')
"""

ATTRIBUTION_SKEW = f"""
SELECT window_start, feature, instance_count, share, abs(share - trained) AS distance, {_ALERT_EXPR}
FROM ({_HOURLY_SHARES})
"""

ATTRIBUTION_DRIFT = f"""
WITH shares AS MATERIALIZED ({_HOURLY_SHARES})
SELECT a.window_start, a.feature, a.instance_count, a.share, abs(a.share - b.share) AS distance,
       {_ALERT_EXPR}
FROM shares a
LEFT JOIN shares b ON a.feature = b.feature AND a.window_start = b.window_start + INTERVAL 1 HOUR
"""

MONITOR_ALERTS = " UNION ALL ".join(
    f"SELECT window_start, feature, '{check}' AS check_name, distance FROM ({query}) WHERE alert"
    for check, query in {
        "feature_skew": FEATURE_SKEW,
        "feature_drift": FEATURE_DRIFT,
        "attribution_skew": ATTRIBUTION_SKEW,
        "attribution_drift": ATTRIBUTION_DRIFT,
    }.items()
)
