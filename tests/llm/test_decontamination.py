import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tickloom.llm.decontamination import find_best_match_end, drop_leaks, mark_leaks
from tickloom.operators import joins

ITEMS_SCHEMA = "item_id long, text string"

# Synthetic benchmark question.
QUESTION = "Which river, flowing north, passes the old mill before it reaches the sea?"


def reference_best_match_end(pattern, text) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != token),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row), row.index(min(row))


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match_end(pattern, text) == reference_best_match_end(pattern, text)


@pytest.mark.parametrize("block_bytes", [200, 10**6])
def test_leaks_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [rng.choices("abcdef", k=rng.randint(5, 30)) for _ in range(12)]
    texts = []
    for _ in range(80):
        mutated = list(rng.choice(items))
        for _ in range(rng.randint(0, 7)):
            pos = rng.randrange(len(mutated) + 1)
            mutated[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcx", k=rng.randint(0, 1)
            )
        texts.append([*rng.choices("abcdef", k=rng.randint(0, 20)), *mutated])
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := reference_best_match_end(item, text)[0]) <= len(item) // 5
    }
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = table(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    marked = collect_by_id(mark_leaks(docs, benchmark, block_bytes=block_bytes))
    actual = {
        (i, leak["item_id"], leak["edits"])
        for i in marked
        for leak in marked[i]["leaks"]
    }
    assert actual == expected
    assert 20 < sum(row["contaminated"] for row in marked.values()) < len(texts)


def test_locates_leak_ignoring_case_and_punctuation(spark):
    mutated = re.sub("[,?]", "", QUESTION).upper().replace("OLD", "néw")
    text = f"{generate_text(100_000, 1)} 😀 {mutated}. More"
    cjk_text = "北へ流れる川はどこですか"
    docs = with_conflicting_columns(
        documents(spark, [(1, text), (2, f"問{cjk_text}答")]), "leaks", "leak"
    )
    marked = collect_by_id(
        mark_leaks(
            docs, table(spark, [(None, QUESTION), (3, cjk_text)] * 2, ITEMS_SCHEMA)
        )
    )
    [leak] = marked[1]["leaks"]
    assert (leak["item_id"], leak["edits"], text[leak["start"] : leak["end"]]) == (
        None,
        1,
        mutated,
    )
    assert marked[2]["contaminated"] and marked[2]["leak"] == [("kept", 1)]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_drops_only_contaminated_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    clean_rows = [
        (1, "yes it is"),
        (2, None),
        (3, ""),
        (4, QUESTION[:35]),
        (5, QUESTION[35:]),
    ]
    docs = documents(
        spark, [(1, QUESTION), (1, QUESTION), (None, QUESTION), *clean_rows]
    )
    benchmark = table(
        spark, [(1, QUESTION), (2, None), (3, ""), (4, "yes")], ITEMS_SCHEMA
    )
    assert to_sorted_tuples(drop_leaks(docs, benchmark)) == clean_rows


def test_large_benchmark_finds_same_leaks_without_collecting_to_driver(
    spark, monkeypatch
):
    items = [(item_id, generate_text(30, item_id)) for item_id in range(40)]
    edge_cases = [
        (None, QUESTION),
        (None, QUESTION),
        (1, QUESTION),
        (41, None),
        (42, ""),
        (43, "yes"),
    ]
    benchmark = table(spark, items + edge_cases, ITEMS_SCHEMA)
    rows = [
        (item_id, f"😀 {text.partition(' ')[2].upper()}.") for item_id, text in items
    ]
    rows += [
        (None, " ".join(text for _, text in items)),
        (50, None),
        (51, generate_text(90, "clean")),
    ]
    docs = documents(
        spark, rows * 2 + [(doc_id, QUESTION) for doc_id in range(100, 700)]
    )
    expected = collect_by_id(mark_leaks(docs, benchmark))
    collected_dtypes = []
    to_arrow = type(docs).toArrow

    def spy_to_arrow(df):
        collected_dtypes.extend(dtype for _, dtype in df.dtypes)
        return to_arrow(df)

    with monkeypatch.context() as patch:
        patch.setattr(type(docs), "toArrow", spy_to_arrow)
        marked = mark_leaks(docs, benchmark, block_bytes=3000)
    assert "string" not in collected_dtypes
    assert collect_by_id(marked) == expected
    assert len(expected[None]["leaks"]) == len(items)


def test_handles_empty_benchmark_or_documents(spark):
    rows = [(1, QUESTION)]
    assert (
        to_sorted_tuples(
            drop_leaks(documents(spark, rows), table(spark, [], ITEMS_SCHEMA))
        )
        == rows
    )
    assert (
        mark_leaks(documents(spark, []), table(spark, rows, ITEMS_SCHEMA)).count() == 0
    )
