"""First-visit features, labelled by whether the visitor purchased on a return visit.

The label is computed across all dates, including those after the visit's period.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.randomness import seeded_hash
from tabwright.functions.scalars import flag
from tabwright.ml.encoders import FeatureRoles
from tabwright.operators.aggregates import top_k
from tabwright.operators.joins import lookup_join
from tabwright.operators.splits import period_for_date
from tabwright.runtime import materialize
from tabwright.sources.schemas import build_columns_ddl

VISITOR_ID = "fullvisitorid"
SESSION_ID = "unique_session_id"
ROW_KEY = "row_key"
LABEL = "will_buy_on_return_visit"

BASIC_FEATURES = FeatureRoles(numeric=("bounces", "time_on_site"))
FEATURES = FeatureRoles(
    numeric=("latest_ecommerce_progress", "bounces", "time_on_site", "pageviews"),
    categorical=("source", "medium", "channelgrouping", "devicecategory", "country"),
)
UNLABELLED_VISITS_SCHEMA = (
    f"{SESSION_ID} string, {build_columns_ddl(FEATURES.numeric, 'bigint')}, "
    f"{build_columns_ddl(FEATURES.categorical, 'string')}"
)
LABELLED_VISITS_SCHEMA = f"{UNLABELLED_VISITS_SCHEMA}, {LABEL} int"

_ACTION_CODE_PATTERN = r"\A[0-9]{1,18}\z"


@dataclass(frozen=True)
class Periods:
    """Inclusive date ranges (yyyyMMdd) for training, evaluation and scoring."""

    train: tuple[str, str] = ("20160801", "20170430")
    eval: tuple[str, str] = ("20170501", "20170630")
    score: tuple[str, str] = ("20170701", "20170801")


DEFAULT_PERIODS = Periods()


def filter_by_period(visits: DataFrame, *periods: str) -> DataFrame:
    return visits.filter(F.col("period").isin(*periods))


def build_visitor_labels(sessions: DataFrame) -> DataFrame:
    """Label each visitor 1 if they ever purchased on a return visit, otherwise 0."""
    return sessions.groupBy(VISITOR_ID).agg(
        F.max(flag(_is_return_purchase())).alias(LABEL)
    )


def count_visitors_by_label(sessions: DataFrame) -> DataFrame:
    return (
        build_visitor_labels(sessions)
        .groupBy(LABEL)
        .agg(F.count("*").alias("total_visitors"))
    )


def build_first_visit_features(
    sessions: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return bounces, time on site and the label for each first visit within ``periods``."""
    visits = _filter_first_visits(sessions, periods).select(
        VISITOR_ID, "visitid", "period", *_engagement_columns()
    )
    return _with_label(visits, sessions)


def get_longest_first_visits(sessions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` first visits by time on site, computing labels only for those visitors."""
    visits = sessions.filter(_is_first_visit()).select(
        VISITOR_ID, *_engagement_columns()
    )
    sort_order = [F.desc("time_on_site"), F.asc(VISITOR_ID), F.asc("bounces")]
    top_visits = materialize(top_k(visits, sort_order, top_n))
    matched_sessions = sessions.join(
        F.broadcast(top_visits.select(VISITOR_ID)), VISITOR_ID, "left_semi"
    )
    labelled_visits = top_visits.join(
        build_visitor_labels(matched_sessions), VISITOR_ID
    )
    return labelled_visits.select(*top_visits.columns, LABEL).orderBy("place")


def build_session_features(
    sessions: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the nine model features and the label for each first visit that has hits.

    Records of the same visit that differ only in their hits are deduplicated, keeping the furthest
    purchase funnel step. Records that differ otherwise stay separate, so session IDs may repeat.
    """
    return build_keyed_session_features(sessions, periods).drop(ROW_KEY)


def build_keyed_session_features(
    sessions: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return :func:`build_session_features` rows with a unique ``row_key`` for dataset splits."""
    # Read only this nested field of the hits, and aggregate it with array functions to avoid an explode.
    action_types = F.col("hits.ecommerceaction.action_type")
    action_codes = F.transform(
        action_types,
        lambda code: F.when(code.rlike(_ACTION_CODE_PATTERN), code.cast("bigint")),
    )
    visits = (
        _filter_first_visits(sessions, periods)
        .filter(F.size(action_types) > 0)
        .select(
            VISITOR_ID,
            "visitid",
            "period",
            *_engagement_columns(),
            "totals.pageviews",
            "trafficsource.source",
            "trafficsource.medium",
            "channelgrouping",
            "device.devicecategory",
            F.coalesce("geonetwork.country", F.lit("")).alias("country"),
            F.array_max(action_codes).alias("progress"),
        )
    )
    key_columns = visits.drop("progress").columns
    grouped_visits = _with_label(visits, sessions).groupBy(*key_columns, LABEL)
    return (
        grouped_visits.agg(F.max("progress").alias("latest_ecommerce_progress"))
        .withColumn(ROW_KEY, seeded_hash(key_columns, ROW_KEY))
        .withColumn(
            SESSION_ID,
            F.concat(VISITOR_ID, F.lit("-"), F.col("visitid").cast("string")),
        )
        .fillna(0, "pageviews")
        .select(SESSION_ID, "period", LABEL, *FEATURES.names, ROW_KEY)
    )


def _is_first_visit() -> Column:
    return F.col("totals.newvisits") == 1


def _is_return_purchase() -> Column:
    return (F.col("totals.transactions") > 0) & F.col("totals.newvisits").isNull()


def _filter_first_visits(sessions: DataFrame, periods: Periods) -> DataFrame:
    """Filter to first visits within ``periods`` and add the ``period`` column.

    The simple range predicate spanning all periods is what enables file skipping in the scan.
    """
    visit_date = F.col("visit_date")
    date_ranges = asdict(periods)
    start_dates, end_dates = zip(*date_ranges.values())
    visits = sessions.filter(
        _is_first_visit() & visit_date.between(min(start_dates), max(end_dates))
    )
    return visits.withColumn("period", period_for_date(visit_date, date_ranges)).filter(
        F.col("period").isNotNull()
    )


def _engagement_columns() -> list[Column]:
    return [
        F.coalesce("totals.bounces", F.lit(0)).alias("bounces"),
        F.coalesce("totals.timeonsite", F.lit(0)).alias("time_on_site"),
    ]


def _with_label(visits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the label by left-joining the small set of return buyers; unmatched visits get 0."""
    return_buyers = build_visitor_labels(sessions.filter(_is_return_purchase()))
    return lookup_join(visits, return_buyers, [VISITOR_ID], "left").fillna(0, LABEL)
