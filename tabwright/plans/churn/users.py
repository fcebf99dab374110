"""Per-user labels and features from the event log.

The log is scanned twice: once to find each user's first engagement, and once to count their events
up to a day after it. The first pass pre-aggregates before the shuffle, and the second distributes
hot keys across many tasks, so a user ID shared by many devices does not cause data skew.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.scalars import flag
from tabwright.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, calendar_parts
from tabwright.ml.encoders import FeatureRoles
from tabwright.operators.aggregates import latest_values
from tabwright.operators.joins import lookup_join
from tabwright.runtime import materialize

USER_ID = "user_pseudo_id"
LABEL = "churned"

# Game events whose per-user counts are used as features.
COUNTED_EVENTS = (
    "user_engagement",
    "level_start_quickplay",
    "level_end_quickplay",
    "level_complete_quickplay",
    "level_reset_quickplay",
    "post_score",
    "spend_virtual_currency",
    "ad_reward",
    "challenge_a_friend",
    "completed_5_levels",
    "use_extra_steps",
)
ATTRIBUTE_PATHS = {
    "country": "geo.country",
    "operating_system": "device.operating_system",
    "language": "device.language",
}
CALENDAR_FEATURES = ("month", "julianday", "dayofweek")

_FIRST = "user_first_engagement"
_LAST = "user_last_engagement"


@dataclass(frozen=True)
class ChurnRules:
    """Definitions of engagement, bounce and churn. Durations are in microseconds.

    A user bounced if their last engagement is within ``bounce_within`` of their first, and
    churned if it is less than ``return_after`` after their first. Event count features include
    events up to ``observe_for`` after the first engagement.
    """

    engagement: str = "user_engagement"
    bounce_within: int = 10 * MICROS_PER_MINUTE
    return_after: int = MICROS_PER_DAY
    observe_for: int = MICROS_PER_DAY
    counted_events: tuple[str, ...] = COUNTED_EVENTS

    @property
    def count_columns(self) -> tuple[str, ...]:
        return tuple(f"cnt_{name}" for name in self.counted_events)

    def counting_only(self, columns: Collection[str]) -> ChurnRules:
        """Return a copy restricted to the event counts in ``columns``, so fewer rows are read."""
        selected_events = tuple(
            name for name in self.counted_events if f"cnt_{name}" in columns
        )
        return replace(self, counted_events=selected_events or (self.engagement,))


DEFAULT_RULES = ChurnRules()
SERVED_FEATURES = FeatureRoles(
    (*DEFAULT_RULES.count_columns, *CALENDAR_FEATURES), tuple(ATTRIBUTE_PATHS)
)


def build_user_lifecycles(
    events: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Return each engaged user's first and last engagement, with bounce and churn labels."""
    return _add_labels(
        _extract_engagements(events, rules)
        .groupBy(USER_ID)
        .agg(*_engagement_range_aggregates()),
        rules,
    )


def build_user_profiles(
    events: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Return each engaged user's lifecycle and latest attributes. Supports streaming input.

    Spark uses a sort-based aggregate to select the latest attributes, so batch input is first
    hash-aggregated to one row per user and attribute combination.
    """
    engagements = _extract_engagements(events, rules)
    if not events.isStreaming:
        engagements = engagements.groupBy(USER_ID, *ATTRIBUTE_PATHS).agg(
            *_engagement_range_aggregates()
        )
    latest_attributes = latest_values(
        F.col(_LAST), {name: F.col(name) for name in ATTRIBUTE_PATHS}
    )
    users = engagements.groupBy(USER_ID).agg(
        *_engagement_range_aggregates(), latest_attributes.alias("last")
    )
    return _add_labels(users, rules, *[f"last.{name}" for name in ATTRIBUTE_PATHS])


def select_lifecycle(profiles: DataFrame) -> DataFrame:
    return profiles.drop(*ATTRIBUTE_PATHS)


def select_demographics(profiles: DataFrame) -> DataFrame:
    return profiles.select(USER_ID, *ATTRIBUTE_PATHS)


def count_users_by_label(profiles: DataFrame) -> DataFrame:
    """Count users grouped by their bounce and churn labels."""
    return profiles.groupBy("bounced", LABEL).agg(F.count("*").alias("count_users"))


def churn_rate(profiles: DataFrame) -> DataFrame:
    """Compute the churn rate among users who did not bounce."""
    counts = profiles.filter(F.col("bounced") == 0).agg(
        F.count("*").alias("count_users"),
        F.count_if(F.col(LABEL) == 1).alias("count_churned"),
    )
    return counts.withColumn("churn_rate", F.try_divide("count_churned", "count_users"))


def count_early_events(
    events: DataFrame, users: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Count the configured events for each user in ``users``, up to their observation cutoff.

    Events before the first engagement are included.
    """
    event_name = F.col("event_name")
    cutoff_column = "ts_24hr_after_first_engagement"
    filtered_events = _filter_valid_events(events).filter(
        event_name.isin(rules.engagement, *rules.counted_events)
    )
    events_with_cutoff = lookup_join(
        filtered_events.select(USER_ID, "event_timestamp", event_name),
        users.select(USER_ID, cutoff_column),
        [USER_ID],
    )
    event_column_pairs = zip(rules.counted_events, rules.count_columns)
    return (
        events_with_cutoff.filter(F.col("event_timestamp") <= F.col(cutoff_column))
        .groupBy(USER_ID)
        .agg(
            *[
                F.count_if(event_name == event).alias(column)
                for event, column in event_column_pairs
            ]
        )
    )


def assemble_training_set(
    profiles: DataFrame, event_counts: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Join profiles with event counts into one labelled feature row per user who did not bounce."""
    non_bounced_users = profiles.filter(F.col("bounced") == 0).join(
        event_counts, USER_ID, "left"
    )
    return non_bounced_users.fillna(0, list(rules.count_columns)).select(
        USER_ID,
        *ATTRIBUTE_PATHS,
        *rules.count_columns,
        "user_first_engagement",
        *CALENDAR_FEATURES,
        LABEL,
    )


def build_training_set(
    events: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Build the churn training set directly from the event log."""
    non_bounced_users = materialize(
        build_user_profiles(events, rules).filter(F.col("bounced") == 0)
    )
    return assemble_training_set(
        non_bounced_users, count_early_events(events, non_bounced_users, rules), rules
    )


def _extract_engagements(events: DataFrame, rules: ChurnRules) -> DataFrame:
    """Select engagements and their attributes, with first and last times set to the event time."""
    engagements = _filter_valid_events(events).filter(
        F.col("event_name") == rules.engagement
    )
    column_mapping = {
        **ATTRIBUTE_PATHS,
        _FIRST: "event_timestamp",
        _LAST: "event_timestamp",
    }
    return engagements.select(
        USER_ID, *[F.col(path).alias(name) for name, path in column_mapping.items()]
    )


def _engagement_range_aggregates() -> list[Column]:
    return [F.min(_FIRST).alias(_FIRST), F.max(_LAST).alias(_LAST)]


def _add_labels(users: DataFrame, rules: ChurnRules, *extra_columns: str) -> DataFrame:
    first_ts, last_ts = F.col(_FIRST), F.col(_LAST)
    return users.select(
        USER_ID,
        first_ts,
        last_ts,
        *calendar_parts(first_ts),
        (first_ts + rules.observe_for).alias("ts_24hr_after_first_engagement"),
        flag(last_ts < first_ts + rules.return_after).alias(LABEL),
        flag(last_ts <= first_ts + rules.bounce_within).alias("bounced"),
        *extra_columns,
    )


def _filter_valid_events(events: DataFrame) -> DataFrame:
    return events.filter(
        F.col(USER_ID).isNotNull() & F.col("event_timestamp").isNotNull()
    )
