import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tickloom.llm import simhash


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    tokens, revisions = words(400, "base"), []
    for step in range(30):
        tokens[13 * step] = f"edit{step}"
        revisions.append(" ".join(tokens))
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "ÀB  cd\x0bEF",
        "a b c d e",
        "no\xa0break",
        "x " * 900,
    ]
    return [
        *revisions,
        *edge_cases,
        revisions[0].upper(),
        generate_text(20_000, "long"),
        generate_text(50, 1),
        generate_text(50, 1),
    ]


def test_groups_match_brute_force_comparison(spark, texts):
    fingerprints = [reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = reference_components(ids, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "fingerprint", "root"
    )
    actual = [
        (i, value % 2**64, c)
        for i, value, c in to_sorted_tuples(simhash.find_near_duplicate_groups(docs_df))
    ]
    assert actual == [(i, fingerprints[i], component_ids[i]) for i in ids]


@pytest.mark.parametrize("count", [10, 10**6, 10**9, 10**13])
def test_near_duplicates_match_on_a_block_mask_at_every_corpus_size(count):
    masks = simhash.build_block_masks(count, 4)
    rng = random.Random(0)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_splitting_skewed_bucket_preserves_connected_components(spark):
    rng = random.Random(1)
    fingerprints = list(
        {sum(1 << bit for bit in rng.sample(range(26), 6)) for _ in range(300)}
    )
    expected_edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4
    ]
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    actual_edges = to_sorted_tuples(
        simhash.find_near_duplicate_edges(fingerprints_df, bucket_part=16)
    )
    assert reference_components(fingerprints, actual_edges) == reference_components(
        fingerprints, expected_edges
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(80, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (2, text_b),
        (None, text_c),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (8, None), (7, "")]), "k", "fingerprint"
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = to_sorted_tuples(deduped_df, "doc_id", "text")
    assert len(actual) == 4 and set(actual) == {
        (2, text_a),
        (2, text_b),
        (7, ""),
        (None, text_c),
    }


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).count() == 0
