import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabwright.llm.chat import (
    CONTROL_STRINGS,
    TokenBudget,
    cautious_tokens,
    escape,
    format_windows,
    parse_windows,
)
from tests.helpers import get_query_plan
from tests.llm.corpora import (
    create_test_dataframe,
    load_reference_encoder,
    generate_text,
    read_table_rows,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


# All chat turns in this file are synthetic test data.
def conversation(conv_id, num_turns, system=True):
    roles = (["system"] * system + ["user", "assistant"] * num_turns)[:num_turns]
    randrange = random.Random(conv_id).randrange
    return [
        (conv_id, 3 * n, roles[n], generate_text(f"{conv_id} {n}", randrange(25)))
        for n in range(num_turns)
    ]


def decode_windows(windows_df):
    turns = defaultdict(list)
    targets = defaultdict(str)
    for window in parse_windows(windows_df).orderBy("first_turn").collect():
        assert window.first_turn == len(turns[window.conv_id])
        turns[window.conv_id] += map(tuple, window.new_turns)
        targets[window.conv_id] += window.loss_text
    return turns, targets


def assert_round_trip(windows_df, rows):
    turns = defaultdict(list)
    targets = defaultdict(str)
    normalized_rows = [
        (turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    ]
    for *_, role, text, conv_id in sorted(normalized_rows, key=lambda row: row[:4]):
        turns[conv_id].append((role, text))
        targets[conv_id] += text * (role == "assistant")
    assert decode_windows(windows_df) == (turns, targets)


def test_windows_keep_system_turn_and_mask_repeated_assistant_turns(spark):
    messages = ["sys", "u1", "a1", "u2", "a2", "long", "a3"]
    roles = ["system", *["user", "assistant"] * 3]
    rows = [
        (1, n, roles[n], text, 50 if text == "long" else 3)
        for n, text in enumerate(messages)
    ]
    windows_df = format_windows(
        create_test_dataframe(spark, rows, f"{TURN_SCHEMA}, counted int"),
        TokenBudget(tokens=21, history_turns=2, history_tokens=10),
        count_tokens=lambda _: F.col("counted"),
    )
    system_prefix = "<s>[SYS]sys[/SYS]"
    actual = parse_windows(windows_df).orderBy("first_turn").collect()
    assert [(w.text, w.loss_text, w.n_tokens, w.over_budget) for w in actual] == [
        (f"{system_prefix}[INST]u1[/INST][ANS]a1</s>[INST]u2[/INST]", "a1", 21, False),
        (f"{system_prefix}[ANS]a1</s>[INST]u2[/INST][ANS]a2</s>", "a2", 21, False),
        (f"{system_prefix}[INST]long[/INST]", "", 58, True),
        (f"{system_prefix}[ANS]a3</s>", "a3", 11, False),
    ]


def test_long_conversations_split_into_sections_without_data_loss(spark):
    rows = [row for n in range(1, 24) for row in conversation(n, n, system=n % 2 == 1)]
    rows += conversation(101, 400)
    budget = TokenBudget(tokens=150, history_turns=2, history_tokens=80)
    windows_df = format_windows(
        create_test_dataframe(spark, rows, TURN_SCHEMA), budget, section_turns=8
    )
    assert not any(
        keyword in get_query_plan(windows_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert_round_trip(windows_df, rows)
    for window in windows_df.collect():
        has_system = window.conv_id % 2
        assert window.n_tokens <= 150
        assert window.section == window.first_turn // 8 * 8
        assert window.is_split == (window.conv_id > 8)
        assert (
            window.text.startswith("<s>[SYS]")
            == has_system
            == window.text.count("[SYS]")
        )
        assert window.first_turn == 0 or 1 <= window.n_repeated - has_system <= 2


@pytest.mark.parametrize("section_turns", [3, 256])
def test_edge_case_turns_round_trip(spark, section_turns):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "[",
        "<",
        "INST]",
        "/s>",
        "\n",
        "😀",
        "$1",
        " ",
    ]
    rows = [
        (1, n, "assistant", "".join(rng.choices(fragments, k=8))) for n in range(200)
    ]
    rows += [(2, 0, "system", None), (2, 1, None, "x"), (2, None, "assistant", "")]
    rows += [
        (2, 1, "tool[TEXT]", "y"),
        (2, 5, "system", "late"),
        (3, 0, "system", "alone"),
    ]
    rows += [(None, 0, "assistant", "twice")] * 5 + [
        (4, 0, "assistant", generate_text(0, 40_000))
    ]
    turns_df = create_test_dataframe(
        spark, rows, TURN_SCHEMA, ["tokens", "first", "order", "conversation", "turns"]
    )
    assert_round_trip(format_windows(turns_df, section_turns=section_turns), rows)
    escaped = [row[0] or "" for row in turns_df.select(escape(F.col("text"))).collect()]
    assert not any(control in text for control in CONTROL_STRINGS for text in escaped)


@pytest.mark.parametrize("tokenizer", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_sample_windows_fit_token_budget_with_real_tokenizer(
    spark, data_dir, tokenizer
):
    rows = read_table_rows(data_dir, "conversations", "conv_id", "turn", "role", "text")
    encode = load_reference_encoder(tokenizer)
    control_pattern = "|".join(map(re.escape, CONTROL_STRINGS))
    for window in format_windows(
        create_test_dataframe(spark, rows, TURN_SCHEMA), count_tokens=cautious_tokens
    ).collect():
        texts = re.split(control_pattern, window.text)
        num_tokens = sum(len(encode(text)) for text in texts) + len(texts) - 1
        assert num_tokens <= window.n_tokens
        assert num_tokens <= TokenBudget().tokens or window.over_budget


def test_grouping_windows_by_section_adds_no_shuffle(spark):
    turns_df = create_test_dataframe(
        spark, conversation(1, 5) + conversation(2, 30), TURN_SCHEMA
    )
    windows_df = format_windows(turns_df, section_turns=8)
    grouped_df = windows_df.groupBy("conv_id", "section").agg(F.collect_list("text"))
    assert get_query_plan(grouped_df).count("hashpartitioning") == get_query_plan(
        windows_df
    ).count("hashpartitioning")


def test_empty_input_returns_no_windows(spark):
    assert format_windows(create_test_dataframe(spark, [], TURN_SCHEMA)).count() == 0
