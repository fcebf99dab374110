"""Analyst reports: custom SQL by period and a paginated buyer ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.scalars import quoted
from tabwright.ml.linear import load_model
from tabwright.operators.metrics import LOGIT_DECIMALS
from tabwright.operators.rankings import Ranking
from tabwright.plans.purchase.logistic import MODEL_NAME
from tabwright.plans.purchase.visits import (
    DEFAULT_PERIODS,
    SESSION_ID,
    Periods,
    filter_by_period,
    build_session_features,
)
from tabwright.sources.schemas import WEB_SESSIONS
from tabwright.sources.tables import read_source, write_table

# Pre-aggregate sessions to one row per channel and visitor so crawler traffic cannot skew the join.
CHANNEL_REPORT_SQL = """
WITH visitors AS (
    SELECT coalesce(channelgrouping, '') AS channelgrouping, fullvisitorid, count(*) AS sessions,
           count(totals.transactions) > 0 AS purchased, count_if(totals.newvisits = 1) > 0 AS is_new
    FROM sessions WHERE visit_date BETWEEN :start_date AND :end_date GROUP BY 1, 2
), return_buyers AS (
    SELECT DISTINCT fullvisitorid, true AS came_back
    FROM sessions WHERE totals.transactions > 0 AND totals.newvisits IS NULL
)
SELECT channelgrouping, sum(sessions) AS session_count, count(*) AS total_visitors,
       count_if(purchased) AS total_purchasers, count_if(purchased) / count(*) AS conversion_rate,
       count_if(is_new) AS new_visitors, count_if(is_new AND came_back) AS return_buyers
FROM visitors LEFT JOIN return_buyers USING (fullvisitorid) GROUP BY channelgrouping
"""


def report_sessions(
    spark: SparkSession,
    source: str,
    target: str,
    sql: str = CHANNEL_REPORT_SQL,
    ranges: Mapping[str, Sequence[str]] | None = None,
    view: str = "sessions",
) -> DataFrame:
    """Run SQL over the nested sessions for each named date range and write the unioned results.

    The sessions are exposed under the name given by ``view``. Each range's first and last day are
    passed as the bind parameters ``:start_date`` and ``:end_date``, never interpolated into the SQL.
    ``ranges`` defaults to the three modelling periods. The table at ``target`` is overwritten, and
    its ``period`` column holds the range name.
    """
    sessions = read_source(spark, source, WEB_SESSIONS)
    # A CTE scopes the name to this statement, so reports can run concurrently in one Spark session.
    escaped_sql = sql.rstrip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    statement = f"WITH {quoted(view)} AS (SELECT * FROM {{rows}}) SELECT * FROM ({escaped_sql}\n)"
    reports = []
    for period, (start_date, end_date) in (ranges or asdict(DEFAULT_PERIODS)).items():
        report = spark.sql(
            statement, {"start_date": start_date, "end_date": end_date}, rows=sessions
        )
        reports.append(report.select(F.lit(period).alias("period"), "*"))
    return write_table(reduce(DataFrame.union, reports), target)


def rank_buyers(
    spark: SparkSession,
    source: str,
    weights: str,
    target: str,
    page_size: int = 10,
    tail: int = 5,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Write a paginated ranking of scoring-period first visits by descending purchase probability."""
    visits = build_session_features(read_source(spark, source, WEB_SESSIONS), periods)
    predictions = load_model(spark, weights, MODEL_NAME).classify(
        filter_by_period(visits, "score")
    )
    sort_order = [F.desc(F.round("logit", LOGIT_DECIMALS)), SESSION_ID]
    scores = predictions.select(SESSION_ID, "logit", "probability")
    return Ranking.store(scores, sort_order, target, page_size, tail).rows


def read_buyer_ranking(
    spark: SparkSession, ranking: str, size: int = 10, offset: int | None = 0
) -> DataFrame:
    """Read ``size`` rows of a saved ranking from ``offset``, or the last rows if it is ``None``."""
    saved_ranking = Ranking.load(spark, ranking)
    return (
        saved_ranking.tail(size)
        if offset is None
        else saved_ranking.slice(offset, size)
    )
