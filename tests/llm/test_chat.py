"""Tests for chat formatting and windowing. All conversations are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import length

from tests.compare import records
from tests.llm.corpus import table, with_conflicting_columns
from tickloom.llm import chat

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BUDGET = chat.WindowBudget(
    tokens=60, history_turns=2, history_tokens=25, segment_turns=7
)
FRAGMENTS = [
    "<",
    "|",
    "\\",
    "[",
    "</s>",
    "[INST]",
    chat.END,
    chat.TURN,
    chat.TEXT,
    "😀",
    "\n",
    "a",
]


def reference_windows(
    turns: list[tuple[str, str]],
) -> list[tuple[list[int], list[int]]]:
    """Pack turns greedily and return the indices of each window's repeated and new turns."""

    def count_tokens(indices: list[int]) -> int:
        return sum(len(turns[i][1]) + 4 for i in indices)

    system = [0] if turns[0][0] == "system" else []
    windows = [([], list(range(min(len(turns), len(system) + 1))))]
    for i in range(len(system) + 1, len(turns)):
        repeated, new = windows[-1]
        if (
            i % BUDGET.segment_turns
            and count_tokens([*repeated, *new, i]) <= BUDGET.tokens
        ):
            new.append(i)
            continue
        history = list(range(max(len(system), i - BUDGET.history_turns), i))
        history_budget = min(
            BUDGET.history_tokens, BUDGET.tokens - count_tokens([*system, i])
        )
        while history and count_tokens(history) > history_budget:
            history.pop(0)
        windows.append(([*system, *history], [i]))
    return windows


@pytest.fixture(scope="module")
def conversations() -> dict:
    rng = random.Random(0)

    def generate_message() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 2, 3, 5, 25])))

    return {
        conv_id: [("system", generate_message())] * rng.randint(0, 1)
        + [
            (("user", "assistant")[n % 2], generate_message())
            for n in range(rng.randint(1, 30))
        ]
        for conv_id in [None, *range(40)]
    }


@pytest.fixture(scope="module")
def windows(spark, conversations) -> dict:
    rows = [
        (c, 700 * n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = with_conflicting_columns(
        table(spark, rows[::-1], TURNS_SCHEMA), "count", "segment", "tokens"
    )
    parsed = records(
        chat.parse_windows(chat.format_chats(turns_df, BUDGET, length("text")))
    )
    parsed.sort(key=lambda row: (str(row["conv_id"]), row["first_turn"]))
    return {
        conv_id: list(group)
        for conv_id, group in groupby(parsed, lambda row: row["conv_id"])
    }


def test_windows_match_greedy_reference(conversations, windows):
    for conv_id, turns in conversations.items():
        expected = [
            (new[0], len(repeated), sum(len(turns[i][1]) + 4 for i in repeated + new))
            for repeated, new in reference_windows(turns)
        ]
        conv_windows = windows[conv_id]
        assert [
            (w["first_turn"], w["repeated_turns"], w["n_tokens"]) for w in conv_windows
        ] == expected
        assert all(
            w["over_budget"] == (w["n_tokens"] > BUDGET.tokens) for w in conv_windows
        )


def test_turns_round_trip_and_each_assistant_turn_is_a_target_once(
    conversations, windows
):
    for conv_id, turns in conversations.items():
        conv_windows = windows[conv_id]
        assert [
            (turn["role"], turn["text"]) for w in conv_windows for turn in w["turns"]
        ] == turns
        assistant_texts = [text for role, text in turns if role == "assistant"]
        assert [
            target for w in conv_windows for target in w["targets"]
        ] == assistant_texts


def test_windows_start_with_system_turn_and_escape_control_tokens(
    conversations, windows
):
    for conv_id, turns in conversations.items():
        for window in windows[conv_id]:
            assert window["text"].startswith(f"{chat.TURN}system") == (
                turns[0][0] == "system"
            )
            assert window["text"].count(chat.END) == window["repeated_turns"] + len(
                window["turns"]
            )
            assert "</s>" not in window["text"] and "[INST]" not in window["text"]


def test_preserves_turns_with_nulls_ties_duplicates_and_long_text(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    parsed = records(
        chat.parse_windows(
            chat.format_chats(table(spark, [*rows, rows[2]], TURNS_SCHEMA))
        )
    )
    assert [
        [tuple(turn.values()) for turn in window["turns"]] for window in parsed
    ] == [
        [("user", "a"), ("user", "a"), ("user", "b"), ("", "")],
        [("user", long_text)],
    ]


def test_many_tied_turns_are_ordered_by_text_without_python_udfs(spark):
    texts = [f"{n:05d}" for n in range(5000)]
    formatted = chat.format_chats(
        table(spark, [(1, 0, "user", t) for t in texts[::-1]], TURNS_SCHEMA)
    )
    parsed = records(chat.parse_windows(formatted).orderBy("first_turn"))
    assert [turn["text"] for window in parsed for turn in window["turns"]] == texts
    assert not re.search(
        "Python|Arrow|Pandas", formatted._jdf.queryExecution().toString()
    )


def test_one_digest_per_conversation_regardless_of_segmentation(spark, conversations):
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    digests = records(
        chat.conversation_digests(
            chat.format_chats(table(spark, rows, TURNS_SCHEMA), BUDGET)
        )
    )
    assert len(digests) == len(conversations)
    for row in digests:
        transcript = "".join(
            f"{role}\n{text}\n" for role, text in conversations[row["conv_id"]]
        )
        assert row["turns_sha256"] == hashlib.sha256(transcript.encode()).hexdigest()


def test_short_conversation_digest_uses_single_shuffle(spark):
    turns_df = table(spark, [(n, 0, "user", "a") for n in range(9)], TURNS_SCHEMA)
    digests = chat.conversation_digests(chat.format_chats(turns_df))
    physical_plan = digests._jdf.queryExecution().executedPlan().executedPlan()
    short_conv_plan = physical_plan.children().head().toString()
    assert (
        "sha2" in short_conv_plan
        and short_conv_plan.count("Exchange hashpartitioning") == 1
    )


def test_empty_input_produces_no_windows(spark):
    assert (
        records(
            chat.conversation_digests(chat.format_chats(table(spark, [], TURNS_SCHEMA)))
        )
        == []
    )
