import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import records, to_sorted_tuples
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.load import measure_max_shuffle_reads
from tickloom.llm import passages
from tickloom.llm.alignments import Aligner
from tickloom.llm.arrays import sizes_to_offsets
from tickloom.llm.compact_windows import (
    PassageMatchConfig,
    align_shingles,
    find_cartesian_tree_nodes,
    find_covered_ranges,
    find_matching_passages,
)
from tickloom.llm.passages import remove_duplicate_passages, deduplicate_passages

PASSAGE = generate_text(120, "passage")


def replace_every_nth_word(text: str, step: int) -> str:
    return " ".join(
        "edit" if n % step == step // 2 else w for n, w in enumerate(text.split())
    )


def extract_passages(text: str) -> set[tuple[str, ...]]:
    tokens = text.split()
    return {tuple(tokens[pos : pos + 50]) for pos in range(len(tokens) - 49)}


@given(st.lists(st.integers(0, 9), min_size=1, max_size=60), st.integers(1, 8))
def test_each_passage_maps_to_one_node_anchored_at_its_min_hash(values, width):
    hashes = np.array(values, np.uint64) << 32
    bounds = np.array([[0], [len(values)]])
    _, left, anchor, right = find_cartesian_tree_nodes(hashes, *bounds, width)
    for start in range(len(values) - width + 1):
        end = start + width
        [passage_anchor] = anchor[
            (left <= start) & (start <= anchor) & (anchor < end) & (end <= right)
        ]
        assert values[passage_anchor] == min(values[start:end])


@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 9))),
    st.data(),
)
def test_interval_join_finds_ranges_meeting_min_coverage(intervals, data):
    min_coverage = data.draw(st.integers(1, 4))
    group, start, size = np.array(intervals, np.int64).reshape(-1, 3).T
    points = [(g, pos) for g, s, n in intervals for pos in range(s, s + n)]
    covered_ranges = zip(*find_covered_ranges(group, start, start + size, min_coverage))
    expected = {point for point in points if points.count(point) >= min_coverage}
    assert {(g, pos) for g, s, e in covered_ranges for pos in range(s, e)} == expected


@pytest.mark.parametrize("changed, matches", [(0, True), (5, True), (6, False)])
def test_matching_uses_jaccard_similarity_of_shingles(changed, matches):
    source, target = np.arange(46), np.arange(46)
    target[20 : 20 + changed] += 1000
    assert (
        list(
            find_matching_passages(
                *align_shingles(target, source), PassageMatchConfig()
            )
        )
        == [(0, 45)] * matches
    )


@pytest.mark.parametrize("variety", [40, 300, 10**6])
def test_batched_alignment_matches_pairwise_alignment(variety):
    rng = np.random.default_rng(variety)
    config = PassageMatchConfig()
    for _ in range(100):
        base, texts = rng.integers(1, variety, 230), []
        for _ in range(4):
            text = base
            for pos, num_deleted, num_inserted in rng.integers(0, (180, 8, 8), (4, 3)):
                text = np.r_[
                    text[:pos],
                    rng.integers(1, variety, num_inserted),
                    text[pos + num_deleted :],
                ]
            texts.append(text[:195].astype(np.uint32))
        expected = np.zeros(200, bool)
        offsets = sizes_to_offsets([200] * 4)
        for source in texts[1:]:
            for first, last in find_matching_passages(
                *align_shingles(texts[0], source), config
            ):
                expected[first : last + config.shingle_words] = True
        aligner = Aligner(np.pad(texts, ((0, 0), (0, 5))).ravel(), offsets)
        assert (
            aligner.with_excerpts(0, 200, np.arange(1, 4)).matched(config) == expected
        ).all()
        assert (
            aligner.with_ranges(0, 200, offsets[1:4], config).matched(config)
            == expected
        ).all()


@pytest.fixture(scope="module")
def cut(spark) -> dict:
    tokens = PASSAGE.split()
    texts = {
        1: f"Opening wörds. {PASSAGE} closing words.",
        2: f"Änother 😀 start\n{PASSAGE.upper()}\nanother end",
        3: f"before {replace_every_nth_word(PASSAGE, 60)} after",
        4: " ".join(
            ["left", *tokens[:40], "put", "in", *tokens[40:80], *tokens[81:], "right"]
        ),
        5: replace_every_nth_word(PASSAGE, 12),
        6: f"{generate_text(40, 'six')} {' '.join(tokens[:49])} {generate_text(40, 'more')}",
        7: f"{generate_text(70, 'twice')} {generate_text(70, 'twice')}",
        8: None,
        9: "",
        10: f"{generate_text(100_000, 'long')} {PASSAGE}",
        None: PASSAGE,
    }
    docs = with_conflicting_columns(
        documents(spark, texts.items()), "spans", "cut", "removed_chars"
    )
    result = collect_by_id(remove_duplicate_passages(docs))
    return {doc_id: row | {"given": texts[doc_id]} for doc_id, row in result.items()}


def test_removes_duplicate_spans_from_later_documents(cut):
    assert cut[2]["text"] == "Änother 😀 start\nanother end"
    assert cut[2]["removed_spans"] == [{"start": 16, "end": 16 + len(PASSAGE)}]
    assert cut[10]["removed_chars"] == cut[None]["removed_chars"] == len(PASSAGE)


def test_removes_near_duplicates_including_edited_words(cut):
    assert (cut[3]["text"], cut[4]["text"]) == ("before after", "left right")


@pytest.mark.parametrize("doc_id", [1, 5, 6, 7, 8, 9])
def test_preserves_original_dissimilar_short_and_intra_document_passages(cut, doc_id):
    row = cut[doc_id]
    assert (row["text"], row["removed_chars"], row["removed_spans"]) == (
        row["given"],
        0,
        [],
    )
    assert row["spans"] == row["a.b"] == [("kept", 1)]


def test_removes_all_exact_duplicates_among_boilerplate(spark):
    rng = random.Random(3)
    lines = [*(words(rng.randint(15, 45), line) for line in range(8)), ["la"] * 40]
    texts = [
        " ".join(sum(rng.choices(lines, k=4), words(5, -n))) for n in range(1, 150)
    ]
    result = collect_by_id(
        remove_duplicate_passages(documents(spark, enumerate(texts)))
    )
    seen_passages, num_checked = set(), 0
    for doc_id, text in enumerate(texts):
        masked_chars = list(text)
        for span in result[doc_id]["removed_spans"]:
            for pos in range(span["start"], span["end"]):
                masked_chars[pos] = (
                    masked_chars[pos] if masked_chars[pos] == " " else "#"
                )
        tokens = text.split()
        masked_tokens = "".join(masked_chars).split()
        for pos in range(len(tokens) - 49):
            if tuple(tokens[pos : pos + 50]) in seen_passages:
                assert set("".join(masked_tokens[pos : pos + 50])) == {"#"}
                num_checked += 1
        seen_passages |= extract_passages(text)
    assert num_checked > 1000


def test_removes_duplicates_near_min_passage_length(spark):
    originals = [(size, generate_text(size, size)) for size in range(49, 90)]
    duplicates = [(1000 + size, text) for size, text in originals]
    deduplicated_df = deduplicate_passages(documents(spark, originals + duplicates))
    assert sorted(to_sorted_tuples(deduplicated_df)) == [*originals, duplicates[0]]


def test_removes_excerpt_of_near_duplicate_even_if_dissimilar_to_original(spark):
    originals = [(doc_id, generate_text(200, doc_id)) for doc_id in range(10)]
    derived = []
    for doc_id, text in originals:
        tokens = text.split()
        tokens[90] = tokens[110] = "edit"
        derived += [
            (100 + doc_id, " ".join(tokens)),
            (200 + doc_id, " ".join(tokens[74:126])),
        ]
    assert (
        to_sorted_tuples(deduplicate_passages(documents(spark, originals + derived)))
        == originals
    )


def replace_words_at(tokens: list[str], places, replacement: str) -> list[str]:
    return [replacement if pos in places else token for pos, token in enumerate(tokens)]


@pytest.mark.parametrize("tile", [2, 1024])
def test_removes_near_duplicates_despite_earlier_fragments_or_variants(
    spark, monkeypatch, tile
):
    monkeypatch.setattr(passages, "_TILE", tile, raising=False)
    # The passages and their edits are synthetic.
    clusters = []
    for seed in range(10):
        short_doc, medium_doc, long_doc = (
            words(60, seed),
            words(70, 100 + seed),
            words(220, 200 + seed),
        )
        variants = [
            replace_words_at(medium_doc, range(start, 70, 15), f"loose{start}")
            for start in (2, 7, 12)
        ]
        fragments = [long_doc[pos : pos + 40] for pos in range(0, 200, 20)]
        # With these two gaps, similarity meets the threshold only if most of long_doc is compared.
        gaps = [*range(100, 106), *range(114, 120)]
        clusters += [
            [
                short_doc[:30],
                short_doc[30:],
                short_doc,
                replace_words_at(short_doc, [30], "edit"),
            ],
            [*variants, medium_doc, replace_words_at(medium_doc, [35], "edit")],
            [*fragments, long_doc, replace_words_at(long_doc, gaps, "edit")],
        ]
    rows = [
        (100 * cluster_id + offset, " ".join(tokens))
        for cluster_id, cluster in enumerate(clusters)
        for offset, tokens in enumerate(cluster, 100 - len(cluster))
    ]
    expected = [(doc_id, text) for doc_id, text in rows if doc_id % 100 != 99]
    assert (
        sorted(to_sorted_tuples(deduplicate_passages(documents(spark, rows))))
        == expected
    )


def test_rows_with_same_id_are_evaluated_independently(spark):
    unique = generate_text(120, "clean")
    duplicate = f"{PASSAGE} tail"
    rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (2, duplicate),
        (2, duplicate),
        (2, unique),
        (3, PASSAGE),
        (4, None),
    ]
    expected = sorted(
        [(1, PASSAGE), (1, PASSAGE), (2, "tail"), (2, "tail"), (2, unique)]
    )
    assert to_sorted_tuples(deduplicate_passages(documents(spark, rows))) == [
        *expected,
        (4, None),
    ]


def test_preserves_row_count_when_input_has_no_passages(spark):
    for rows in ([], [(1, None)], [(1, "a b"), (2, "a b")]):
        assert len(records(remove_duplicate_passages(documents(spark, rows)))) == len(
            rows
        )


def test_hot_passage_is_not_shuffled_to_single_task(spark):
    num_copies = 6000
    passage = generate_text(50, "hot")
    deduplicated_rows = []

    def flood(session, _):
        session.conf.set("spark.sql.adaptive.enabled", "false")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.shuffle.partitions", "16")
        docs = session.range(num_copies).toDF("doc_id").withColumn("text", lit(passage))
        deduplicated_rows.extend(to_sorted_tuples(deduplicate_passages(docs)))
        return docs

    assert 0 < measure_max_shuffle_reads(spark, "", [flood])["flood"] < 0.8 * num_copies
    assert deduplicated_rows == [(0, passage)]


def test_shuffle_reads_scale_linearly_with_near_duplicate_cluster_size(spark):
    # Each synthetic near duplicate has a region with too many edits to match.
    base = words(240, "family")
    edit_positions = range(90, 150, 8)
    shuffle_reads = []
    for size in (60, 240):
        rows = [
            (n, " ".join(replace_words_at(base, edit_positions, f"edit{n}")))
            for n in range(size)
        ]

        def family(session, _, rows=rows):
            session.conf.set("spark.sql.shuffle.partitions", "1")
            return remove_duplicate_passages(documents(session, rows))

        shuffle_reads.append(measure_max_shuffle_reads(spark, "", [family])["family"])
    assert 0 < shuffle_reads[1] < 5 * shuffle_reads[0]


def test_documents_sharing_only_boilerplate_are_not_compared(spark, monkeypatch):
    compared_docs = []
    original_matches = passages._matches

    def spy_matches(profiles, runs, config):
        compared_docs.extend(to_sorted_tuples(runs.select("doc").distinct()))
        return original_matches(profiles, runs, config)

    monkeypatch.setattr(passages, "_TILE", 8)
    monkeypatch.setattr(passages, "_matches", spy_matches)
    # The shared boilerplate line and the single near duplicate are synthetic.
    unique_tokens = [[f"w{doc_id}x{pos}" for pos in range(40)] for doc_id in range(60)]
    texts = [
        [*tokens[:20], *words(30, "line"), *tokens[20:]] for tokens in unique_tokens
    ]
    rows = list(
        enumerate(map(" ".join, [*texts, replace_words_at(texts[41], [35], "edit")]))
    )
    assert (
        sorted(to_sorted_tuples(deduplicate_passages(documents(spark, rows))))
        == rows[:-1]
    )
    assert set(compared_docs) <= {(41,), (60,)}
