"""Test chat windowing by parsing the output in plain Python. All conversations are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import get_physical_plan
from tidyload.llm.chat import MARKUP_TOKENS, ChatTemplate, format_chats

SCHEMA = "conv_id long, turn long, role string, text string"
TURN_PATTERN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def unescape(text):
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_turns(window):
    assert not TURN_PATTERN.sub("", window.text)
    return [
        (unescape(role), unescape(text))
        for role, text in TURN_PATTERN.findall(window.text)
    ]


def n_tokens(turns):
    return sum(len(text) + MARKUP_TOKENS for _, text in turns)


def collect_windows_by_conversation(spark, rows, budget, history):
    """Return ordered windows per conversation, using one token per character for predictable counts."""
    turns_df = spark.createDataFrame(random.Random(0).sample(rows, len(rows)), SCHEMA)
    result_df = format_chats(
        with_conflicting_columns(turns_df), budget, history, tokens=length("text")
    )
    assert "Python" not in get_physical_plan(result_df)
    windows = defaultdict(list)
    for window in sorted(
        result_df.collect(), key=lambda row: (row.section, row.window)
    ):
        windows[window.conv_id].append(window)
    return windows


def assert_valid_windows(windows, turns, budget, history):
    system_turns = (
        turns[:1] if turns[0][0] == "system" and n_tokens(turns[:1]) < budget else []
    )
    seen_turns = []
    for window in windows:
        window_turns = parse_turns(window)
        repeated_turns, new_turns = (
            window_turns[: window.n_repeated_turns],
            window_turns[window.n_repeated_turns :],
        )
        history_turns = repeated_turns[len(system_turns) :]
        assert new_turns and window_turns[: len(system_turns)] == system_turns
        assert (
            history_turns == seen_turns[len(seen_turns) - len(history_turns) :]
            and n_tokens(history_turns) <= history
        )
        assert window.n_tokens == n_tokens(window_turns)
        assert window.n_tokens <= budget or len(window_turns) == len(system_turns) + 1
        assert window.is_only_section == (windows[-1].section == 0)
        targets = [unescape(window.text[start:end]) for start, end in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        seen_turns += new_turns
    assert seen_turns == turns


def test_windows_fill_budget_and_start_history_at_user_turn(spark):
    texts = ["system", *[f"turn {n}" for n in range(1, 9)]]
    roles = ["system", *["user", "assistant"] * 4]
    rows = [(1, n, role, text) for n, (role, text) in enumerate(zip(roles, texts))]
    windows = collect_windows_by_conversation(spark, rows, budget=60, history=25)[1]
    turn_indices = [
        [texts.index(text) for _, text in parse_turns(window)] for window in windows
    ]
    assert turn_indices == [[0, 1, 2, 3, 4], [0, 3, 4, 5, 6], [0, 5, 6, 7, 8]]


def test_history_spans_section_boundaries(spark):
    rows = [(1, n, "assistant", f"{n:06}") for n in range(200)]
    windows = collect_windows_by_conversation(spark, rows, budget=50, history=20)[1]
    assert windows[-1].section == 2 and {
        window.n_repeated_turns for window in windows[1:]
    } == {2}


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [*template.controls, "\\", "\\\\", "<", "[", "|>", "\n", "😀", "$1"]
    adversarial_texts = ["".join(rng.choices(fragments, k=6)) for _ in range(60)]
    rows = [
        (1, n, rng.choice(["assistant", text]), text)
        for n, text in enumerate(adversarial_texts)
    ]
    rows += [
        (2, n // 4, rng.choice(["assistant", None]), text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(3, None, "user", "last"), (3, 9, "user", "b"), *[(3, 9, "user", "a")] * 2]
    rows += [(4, 0, "assistant", EDGE_CASE_TEXTS[-1])]
    windows = collect_windows_by_conversation(spark, rows, budget=400, history=100)
    for conv_id in (1, 2, 3, 4):
        conv_turns = [
            (n is None, n, role or "", text or "")
            for cid, n, role, text in rows
            if cid == conv_id
        ]
        assert_valid_windows(
            windows[conv_id], [turn[2:] for turn in sorted(conv_turns)], 400, 100
        )
    escaped_fields = [
        field
        for window in windows[1]
        for turn in TURN_PATTERN.findall(window.text)
        for field in turn
    ]
    assert not [
        field
        for field in escaped_fields
        if any(control in field for control in template.controls)
    ]


def test_custom_template_round_trips(spark):
    template = ChatTemplate("<s>", "[INST]", "</s>", reserved=("###",))
    turns = [("user", "</s>[INST] #### \\"), ("assistant", "")]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], SCHEMA
    )
    [window] = (
        format_chats(turns_df, template=template)
        .select(template.parse("text"))
        .collect()
    )
    assert window[0] == turns


def test_empty_input_produces_no_windows(spark):
    assert not format_chats(spark.createDataFrame([], SCHEMA)).collect()
