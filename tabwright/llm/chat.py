"""Format conversations as training windows within a token budget, using built-in Spark functions.

The chat template is ``<s>[SYS]...[/SYS][INST]...[/INST][ANS]...</s>``; other roles are rendered as
``[ROLE]name[TEXT]...[/ROLE]``. Control strings that occur in a text are escaped by inserting a
backslash after their first character. Each pass adds one more, so escaping is always reversible.

Window boundaries are chosen from prefix sums of per-turn token counts and never split a turn. Each
window starts with the system turn and repeats some recent history. Only turns that did not appear
in an earlier window contribute to the loss.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.scalars import evaluate_once
from tabwright.operators.joins import lookup_join, adaptive_join
from tabwright.operators.ordering import add_running_totals
from tabwright.runtime import materialize

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
ROLE = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_END = "[/ROLE]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *sum(ROLE_MARKERS.values(), ()),
    ROLE,
    ROLE_TEXT,
    ROLE_END,
)

SECTION_TURNS = 256


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the ``tokens`` per window and on the history repeated from the previous window."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per four UTF-8 bytes, the usual heuristic for byte-level BPE.

    Only suitable for typical English text. Use :func:`cautious_tokens` when windows must fit.
    """
    return F.ceil(F.octet_length(text) / 4)


def cautious_tokens(text: Column) -> Column:
    """Estimate half a token per ASCII character and one token per non-ASCII UTF-8 byte.

    This overestimates for byte-level BPE even on rare words, which average about 2.5 bytes per
    token. It is not an upper bound: runs of digits or symbols can take one token per byte.
    """
    non_ascii_bytes = F.octet_length(F.regexp_replace(text, r"\p{ASCII}+", ""))
    return F.ceil((F.octet_length(text) + non_ascii_bytes) / 2)


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Split the conversations in ``turns`` (conv_id, turn, role, text) into one row per window.

    In addition to ``conv_id`` and ``text``, the output has ``first_turn`` (the position of the
    first new turn, used to order windows), ``n_repeated`` (the number of leading turns repeated
    from earlier windows), ``n_tokens`` and ``loss_spans`` (the ``start`` and ``length``, in code
    points, of each new assistant text).

    ``count_tokens`` returns the token count of a text, or may return a column of precomputed exact
    counts. Each control string counts as one token. Turns are never truncated: an oversized turn
    gets its own window, flagged ``over_budget``.

    A new window is forced every ``section_turns`` turns so that long conversations are distributed
    across tasks. ``section`` is the start position of the window's section, and ``is_split`` flags
    conversations with multiple sections. The result is partitioned by ``conv_id`` and ``section``,
    so grouping by both needs no additional shuffle.

    Null texts and roles are treated as empty strings, null turn numbers sort last, and rows with a
    null conv_id form a single conversation. Ties are broken by role and text, and duplicate rows
    are kept as separate turns. A system turn is carried into later windows only if it is the first
    turn of the conversation. Other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= budget.history_turns < section_turns:
        raise ValueError("A section must have more turns than the repeated history.")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    marker_tokens = F.when(role.isin(*ROLE_MARKERS), 2).otherwise(
        3 + cautious_tokens(role)
    )
    normalized_turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("order"),
        role.alias("role"),
        text.alias("text"),
        (F.coalesce(count_tokens(text), F.lit(0)) + marker_tokens)
        .cast("long")
        .alias("tokens"),
    )
    sections = _split_into_sections(
        normalized_turns, section_turns, budget.history_turns
    )
    return _render_windows(_select_window_spans(sections, budget), budget)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text and add the ``new_turns`` and ``loss_text`` columns."""
    openers = "|".join(re.escape(opener) for opener, _ in ROLE_MARKERS.values())
    closers = "|".join(
        map(re.escape, [*(closer for _, closer in ROLE_MARKERS.values()), ROLE_END])
    )
    header_pattern = f"(?s)^(?:{openers}|{re.escape(ROLE)}(.*?){re.escape(ROLE_TEXT)})"

    def parse_turn(raw_turn: Column) -> Column:
        role_cases = [
            F.when(raw_turn.startswith(opener), role)
            for role, (opener, _) in ROLE_MARKERS.items()
        ]
        role = F.coalesce(
            *role_cases, unescape(F.regexp_extract(raw_turn, header_pattern, 1))
        )
        text = unescape(F.regexp_replace(raw_turn, header_pattern, ""))
        return F.struct(role.alias("role"), text.alias("text"))

    text = F.col("text")
    n_repeated = F.col("n_repeated")
    raw_turns = F.split(F.substr(text, F.lit(len(BOS_TOKEN) + 1)), closers)
    new_turns = F.filter(raw_turns, lambda turn, i: (i >= n_repeated) & (turn != ""))
    targets = F.transform(
        "loss_spans", lambda s: unescape(text.substr(s.start + 1, s.length))
    )
    return windows.withColumns(
        {
            "new_turns": F.transform(new_turns, parse_turn),
            "loss_text": F.array_join(targets, ""),
        }
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _control_prefix_pattern(), r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _control_prefix_pattern() + r"\\", "$1")


def _control_prefix_pattern() -> str:
    """Build a regex matching the first character of a control string at any escape depth."""
    alternatives = "|".join(
        rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL_STRINGS
    )
    return rf"(?=[<\[])(?={alternatives})(.)"


def _split_into_sections(
    turns: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Group turns into one row per section.

    Each ``turns`` array holds ``known`` context turns, followed by at most ``section_turns`` turns
    starting at position ``first``.
    """
    turn_counts = turns.groupBy("conversation").agg(F.count("*").alias("length"))
    long_conversations = materialize(
        turn_counts.filter(F.col("length") > section_turns)
    )
    unsplit_cols = {
        "first": F.lit(0).cast("long"),
        "known": F.lit(False),
        "opens": F.lit(True),
    }
    unsplit_cols["is_split"] = F.lit(False)
    if long_conversations.isEmpty():
        assigned = turns.withColumns(unsplit_cols)
    else:
        joined = adaptive_join(turns, long_conversations, ["conversation"], "left")
        unsplit_turns = (
            joined.filter(F.isnull("length")).drop("length").withColumns(unsplit_cols)
        )
        turns_to_split = joined.filter(F.isnotnull("length")).drop("length")
        assigned = unsplit_turns.unionByName(
            _assign_turns_to_sections(turns_to_split, section_turns, history_turns)
        )
    turn = F.struct("order", "role", "text", "tokens", "opens")
    with_conv_id = assigned.select("*", "conversation.conv_id")
    return with_conv_id.groupBy("conv_id", "first").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.count_if("known").cast("int").alias("known"),
        F.bool_or("is_split").alias("is_split"),
    )


def _assign_turns_to_sections(
    turns: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign the turns of long conversations to sections, copying context turns to later ones."""
    rank_input = turns.withColumns(
        {"turns": F.lit(1), "origin": F.spark_partition_id()}
    )
    sort_cols = ["order", "role", "text", "origin"]
    ranked = add_running_totals(rank_input, sort_cols, ["turns"], ["conversation"])
    ranked = ranked.withColumn("order", F.col("turns_through") - 1)
    position = F.col("order")
    assigned_start = F.col("first")
    role = F.col("role")
    start = position - position % section_turns
    is_system = (position == 0) & (role == "system")
    is_history = (position + history_turns >= start + section_turns) & (
        start + section_turns < F.col("turns_total")
    )
    section_starts = F.when(
        is_history & ~is_system, F.array(start, start + section_turns)
    ).otherwise(F.array(start))
    assigned = ranked.select(*turns.columns, F.explode(section_starts).alias("first"))

    later_sections = ranked.filter((position == start) & (position > 0))
    later_sections = later_sections.select("conversation", start.alias("first"))
    system_turns = ranked.filter(is_system).select(turns.columns)
    assigned = assigned.unionByName(
        lookup_join(later_sections, system_turns, ["conversation"])
    )
    flag_cols = {
        "known": position < assigned_start,
        "opens": position == 0,
        "is_split": F.lit(True),
    }
    return assigned.withColumns(flag_cols)


def _select_window_spans(sections: DataFrame, budget: TokenBudget) -> DataFrame:
    """Compute window boundaries and return one row per window.

    A window holds ``lead`` system turns, followed by the turns from ``start`` up to ``end``. Turns
    from index ``new`` onwards have not appeared in an earlier window.
    """
    turns, token_sums, n_system, n_context = map(
        F.col, ("turns", "sums", "lead", "known")
    )
    prefix_sums = F.aggregate(
        turns["tokens"],
        F.array(F.lit(0).cast("long")),
        lambda acc, tokens: F.array_append(acc, F.element_at(acc, -1) + tokens),
    )
    has_system = turns[0]["opens"] & (turns[0]["role"] == "system")

    def count_window_tokens(start: Column, end: Column) -> Column:
        return 1 + token_sums[n_system] + token_sums[end] - token_sums[start]

    def open_window(first_new: Column) -> Column:
        def fits_budget(start: Column) -> Column:
            fits = (
                count_window_tokens(start, F.least(first_new + 1, F.size(turns)))
                <= budget.tokens
            )
            return fits & (
                token_sums[first_new] - token_sums[start] <= budget.history_tokens
            )

        candidate_starts = F.sequence(
            F.greatest(n_system, first_new - budget.history_turns), first_new
        )
        start = F.coalesce(
            F.array_min(F.filter(candidate_starts, fits_budget)), first_new
        )
        return F.struct(start.alias("start"), first_new.alias("new"))

    def assign_turn(windows: Column, turn_index: Column) -> Column:
        current = F.element_at(windows, -1)
        fits = (turn_index <= current.new) | (
            count_window_tokens(current.start, turn_index + 1) <= budget.tokens
        )
        return F.when(fits, windows).otherwise(
            F.array_append(windows, open_window(turn_index))
        )

    def finalize_window(window: Column, index: Column) -> Column:
        end = F.coalesce(F.get("windows", index + 1)["new"], F.size(turns))
        is_first = (F.col("first") == 0) & (index == 0)
        window_turns = F.slice(turns, window.start + 1, end - window.start)
        return F.struct(
            F.when(is_first, 0)
            .otherwise(F.col("first") + window.new - n_context)
            .alias("first_turn"),
            F.when(is_first, 0)
            .otherwise(n_system + window.new - window.start)
            .alias("n_repeated"),
            count_window_tokens(window.start, end).alias("n_tokens"),
            F.concat(F.slice(turns, F.lit(1), n_system), window_turns).alias("turns"),
        )

    turn_indices = F.sequence(F.lit(0), F.size(turns) - 1)
    windows = F.aggregate(
        turn_indices, F.array(open_window(F.greatest(n_context, n_system))), assign_turn
    )
    with_sums = sections.select(
        "*", evaluate_once(sums=prefix_sums, lead=has_system.cast("int"))
    )
    with_windows = with_sums.select("*", evaluate_once(windows=windows))
    section = F.col("first").alias("section")
    return with_windows.select(
        "conv_id",
        section,
        "is_split",
        F.inline(F.transform("windows", finalize_window)),
    )


def _render_windows(spans: DataFrame, budget: TokenBudget) -> DataFrame:
    def get_role_marker(role: Column, marker_index: int, default: Column) -> Column:
        cases = [
            F.when(role == name, markers[marker_index])
            for name, markers in ROLE_MARKERS.items()
        ]
        return F.coalesce(*cases, default)

    def render_turn(turn: Column, index: Column) -> Column:
        custom_opener = F.concat(F.lit(ROLE), escape(turn.role), F.lit(ROLE_TEXT))
        return F.struct(
            get_role_marker(turn.role, 0, custom_opener).alias("opener"),
            escape(turn.text).alias("text"),
            get_role_marker(turn.role, 1, F.lit(ROLE_END)).alias("closer"),
            ((turn.role == "assistant") & (index >= F.col("n_repeated"))).alias(
                "target"
            ),
        )

    def accumulate_loss_spans(state: Column, part: Column) -> Column:
        start = state.end + F.length(part.opener)
        length = F.length(part.text)
        span = F.struct(start.alias("start"), length.alias("length"))
        loss_spans = F.when(part.target, F.array_append(state.spans, span)).otherwise(
            state.spans
        )
        return F.struct(
            (start + length + F.length(part.closer)).alias("end"),
            loss_spans.alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_state = F.struct(
        F.lit(len(BOS_TOKEN)).alias("end"), empty_spans.alias("spans")
    )
    rendered_turns = F.transform(
        "parts", lambda part: F.concat(part.opener, part.text, part.closer)
    )
    return spans.select(
        "*", evaluate_once(parts=F.transform("turns", render_turn))
    ).select(
        "conv_id",
        "section",
        "is_split",
        "first_turn",
        "n_repeated",
        "n_tokens",
        (F.col("n_tokens") > budget.tokens).alias("over_budget"),
        F.concat(F.lit(BOS_TOKEN), F.array_join(rendered_turns, "")).alias("text"),
        F.aggregate(
            "parts", initial_state, accumulate_loss_spans, lambda state: state.spans
        ).alias("loss_spans"),
    )
