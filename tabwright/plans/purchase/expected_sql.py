"""DuckDB reference queries that compute the exact expected purchase results."""

from tabwright.ml.expected_sql import intercept, linear_scores_sql, linear_terms_sql
from tabwright.operators.expected_sql import box_stats, histograms_sql
from tabwright.plans.purchase.visits import FEATURES
from tabwright.plans.requests.expected_sql import REQUEST_ELEMENTS, REQUEST_INSTANCES

_NUMBERS = FEATURES.numeric
_TEXTS = FEATURES.categorical

CONVERSION_RATE = """
SELECT count(DISTINCT fullvisitorid) AS total_visitors,
       count(DISTINCT fullvisitorid) FILTER (totals.transactions IS NOT NULL) AS total_purchasers,
       total_purchasers / nullif(total_visitors, 0) AS conversion_rate
FROM web_sessions
"""

TOP_PRODUCTS = """
WITH entries AS (
    SELECT unnest(hit.product, recursive := true)
    FROM (SELECT unnest(hits) AS hit FROM web_sessions)
), sales AS (
    SELECT v2productname, v2productcategory, sum(productquantity)::BIGINT AS units_sold,
           round(sum(localproductrevenue)::DECIMAL(30, 0) * 0.000001, 2)::DOUBLE AS revenue
    FROM entries GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY revenue DESC, v2productname, v2productcategory)::INT AS place, *
FROM sales ORDER BY place LIMIT 5
"""

RETURN_BUYER_LABELS = """
SELECT fullvisitorid,
       max(if(totals.transactions > 0 AND totals.newvisits IS NULL, 1, 0))
           AS will_buy_on_return_visit
FROM web_sessions GROUP BY fullvisitorid
"""

RETURN_BUYER_COUNTS = f"""
SELECT will_buy_on_return_visit, count(*) AS total_visitors
FROM ({RETURN_BUYER_LABELS}) GROUP BY ALL
"""

_FIRST_VISITS = f"""
SELECT *, coalesce(totals.bounces, 0) AS bounces, coalesce(totals.timeonsite, 0) AS time_on_site,
       CASE WHEN visit_date BETWEEN '20160801' AND '20170430' THEN 'train'
            WHEN visit_date BETWEEN '20170501' AND '20170630' THEN 'eval'
            WHEN visit_date BETWEEN '20170701' AND '20170801' THEN 'score' END AS period
FROM web_sessions JOIN ({RETURN_BUYER_LABELS}) USING (fullvisitorid) WHERE totals.newvisits = 1
"""

FIRST_VISIT_FEATURES = f"""
SELECT fullvisitorid, visitid, period, bounces, time_on_site, will_buy_on_return_visit
FROM ({_FIRST_VISITS}) WHERE period IS NOT NULL
"""

LONGEST_FIRST_VISITS = f"""
SELECT row_number() OVER (ORDER BY time_on_site DESC, fullvisitorid, bounces)::INT AS place,
       fullvisitorid, bounces, time_on_site, will_buy_on_return_visit
FROM ({_FIRST_VISITS}) ORDER BY place LIMIT 10
"""

SESSION_FEATURES = f"""
SELECT fullvisitorid || '-' || visitid AS unique_session_id, period, will_buy_on_return_visit,
       max(try_cast(code AS BIGINT)) FILTER (regexp_full_match(code, '[0-9]{{1,18}}'))
           AS latest_ecommerce_progress,
       bounces, time_on_site, coalesce(totals.pageviews, 0) AS pageviews,
       trafficsource.source, trafficsource.medium, channelgrouping, device.devicecategory,
       coalesce(geonetwork.country, '') AS country
FROM (
    SELECT * EXCLUDE (hits), unnest(hits).ecommerceaction.action_type AS code
    FROM ({_FIRST_VISITS})
)
WHERE period IS NOT NULL
GROUP BY 1, 2, 3, 5, 6, totals.pageviews, 8, 9, 10, 11, 12
"""

CHANNELS_BY_PERIOD = f"""
SELECT period, coalesce(channelgrouping, '') AS channelgrouping, count(*) AS session_count,
       count(DISTINCT fullvisitorid) AS total_visitors,
       count(DISTINCT fullvisitorid) FILTER (totals.transactions IS NOT NULL) AS total_purchasers,
       total_purchasers / total_visitors AS conversion_rate,
       count(DISTINCT fullvisitorid) FILTER (totals.newvisits = 1) AS new_visitors,
       count(DISTINCT fullvisitorid) FILTER (totals.newvisits = 1 AND will_buy_on_return_visit = 1)
           AS return_buyers
FROM web_sessions JOIN ({RETURN_BUYER_LABELS}) USING (fullvisitorid)
JOIN (
    VALUES ('train', '20160801', '20170430'), ('eval', '20170501', '20170630'),
           ('score', '20170701', '20170801')
) periods(period, first_day, last_day) ON visit_date BETWEEN first_day AND last_day
GROUP BY 1, 2
"""

_SESSIONS_TO_RANK = f"SELECT * FROM ({SESSION_FEATURES}) WHERE period = 'score'"
BUYER_RANKING = f"""
SELECT place, (place + 9) // 10 AS page, unique_session_id, logit, probability,
       place > count(*) OVER () - 5 AS in_tail
FROM (
    SELECT *, row_number() OVER (ORDER BY round(logit, 9) DESC, unique_session_id) AS place
    FROM ({linear_scores_sql(_SESSIONS_TO_RANK, "purchase", _NUMBERS, _TEXTS)})
)
"""

SESSION_HISTOGRAMS = histograms_sql(SESSION_FEATURES, _NUMBERS)
SESSION_BOX_STATS = box_stats(SESSION_FEATURES, _NUMBERS)

_VISITS = f"""
visits AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({SESSION_FEATURES}))
"""

SESSION_VOCABULARIES = f"""
WITH counts AS (
    SELECT feature, category, count(*) AS n
    FROM (
        SELECT unnest({list(_TEXTS)}) AS feature, unnest([{", ".join(_TEXTS)}]) AS category
        FROM ({SESSION_FEATURES}) WHERE period = 'train'
    ) GROUP BY ALL
    UNION ALL SELECT unnest({list(_TEXTS)}), NULL, 0
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY feature ORDER BY category IS NULL, n DESC, category) r,
           r <= 4 AND category IS NOT NULL AS kept
    FROM counts
)
SELECT feature, if(kept, r, 0)::INT AS slot, if(kept, category, NULL) AS category,
       sum(n)::BIGINT AS row_count
FROM ranked GROUP BY ALL
"""

_VECTOR_ENTRIES = [
    *(
        f"""[coalesce(({name} - avg({name}) FILTER (period = 'train') OVER ())
            / nullif(stddev_pop({name}) FILTER (period = 'train') OVER (), 0), 0)]"""
        for name in _NUMBERS
    ),
    *(
        f"list_transform(range(5), lambda k: (k = {name}_slot)::DOUBLE)"
        for name in _TEXTS
    ),
]
_SLOTS = ", ".join(
    f"coalesce((SELECT slot FROM words WHERE feature = '{n}' AND category = {n}), 0) AS {n}_slot"
    for n in _TEXTS
)
SESSION_FEATURE_VECTORS = f"""
WITH words AS MATERIALIZED ({SESSION_VOCABULARIES})
SELECT unique_session_id, period, will_buy_on_return_visit, {" || ".join(_VECTOR_ENTRIES)} AS features
FROM (SELECT *, {_SLOTS} FROM ({SESSION_FEATURES}))
"""

_EVAL_SESSIONS = f"""
SELECT *, will_buy_on_return_visit AS y FROM ({SESSION_FEATURES}) WHERE period = 'eval'
"""
PURCHASE_MODEL_EVALUATION = " UNION ALL ".join(f"""(
    WITH scored AS MATERIALIZED ({linear_scores_sql(_EVAL_SESSIONS, model, _NUMBERS, _TEXTS)}),
    area AS (
        SELECT avg(sign(round(p.logit, 9) - round(n.logit, 9)) + 1) / 2 AS roc_auc
        FROM scored p JOIN scored n ON p.y > n.y
    )
    SELECT '{model}' AS model_name, eval_rows, roc_auc,
           CASE WHEN roc_auc > 0.9 THEN 'good' WHEN roc_auc > 0.8 THEN 'fair'
                WHEN roc_auc > 0.7 THEN 'decent' WHEN roc_auc > 0.6 THEN 'not great'
                ELSE 'poor' END AS model_quality, accuracy, log_loss
    FROM area, (
        SELECT count(*) AS eval_rows, avg(((logit > 0)::INT = y)::INT) AS accuracy,
               avg(-ln(greatest(1 / (1 + exp(if(y = 1, -logit, logit))), 1e-15))) AS log_loss
        FROM scored
    ))""" for model in ("purchase_basic", "purchase"))

PURCHASE_EXPLANATIONS = f"""
WITH {_VISITS},
terms AS (
    SELECT *,
           coalesce(avg(term) FILTER (period = 'train') OVER (PARTITION BY feature), 0) AS centre,
           round(abs(term - centre), 9) AS size
    FROM ({linear_terms_sql("visits", "purchase", _NUMBERS, _TEXTS)}) JOIN visits USING (rid)
)
SELECT unique_session_id, {intercept("purchase")} + sum(term) AS logit,
       {intercept("purchase")} + sum(centre) AS baseline_logit,
       list(feature ORDER BY size DESC, feature)[:5] AS top_features,
       list(term - centre ORDER BY size DESC, feature)[:5] AS top_attributions
FROM terms WHERE period = 'score' GROUP BY rid, unique_session_id
"""

_BASELINE_VALUES = ", ".join(
    [
        *(
            f"(SELECT median({n}) FROM visits WHERE period = 'train') AS {n}"
            for n in _NUMBERS
        ),
        *(
            f"""(SELECT {name} FROM visits WHERE period = 'train' AND {name} IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS {name}"""
            for name in _TEXTS
        ),
    ]
)
EXPLAINED_PREDICTIONS = f"""
WITH {_VISITS}, typical AS MATERIALIZED (SELECT 0 AS rid, {_BASELINE_VALUES})
SELECT unique_session_id, {", ".join(FEATURES.names)},
       logit, 1 / (1 + exp(-logit)) AS probability, baseline_logit, attributions
FROM visits JOIN (
    SELECT own.rid, {intercept("purchase")} + sum(own.term) AS logit,
           {intercept("purchase")} + sum(base.term) AS baseline_logit,
           list(own.term - base.term ORDER BY list_position({list(FEATURES.names)}, feature))
               AS attributions
    FROM ({linear_terms_sql("visits", "purchase", _NUMBERS, _TEXTS)}) own
    JOIN ({linear_terms_sql("typical", "purchase", _NUMBERS, _TEXTS)}) base USING (feature)
    GROUP BY own.rid
) USING (rid)
WHERE period = 'score'
"""

_REQUEST_FIELDS = ", ".join(
    f"max({'number' if name in _NUMBERS else 'text'}_value) FILTER (field = '{name}') AS {name}"
    for name in FEATURES.names
)
_INSTANCES = f"""
SELECT request_id, instance_index, {_REQUEST_FIELDS}
FROM ({REQUEST_ELEMENTS}) e LEFT JOIN ({REQUEST_INSTANCES}) USING (request_id, instance_index)
WHERE e.endpoint = 'purchase' AND kind = 'OBJECT' GROUP BY ALL
"""
PURCHASE_REQUEST_SCORES = f"""
SELECT request_id, instance_index, logit, probability, (logit > 0)::INT AS prediction
FROM ({linear_scores_sql(_INSTANCES, "purchase", _NUMBERS, _TEXTS)})
"""
