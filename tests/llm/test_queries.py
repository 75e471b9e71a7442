"""Tests for the built-in corpus queries and pipeline, using the sample tables and edge cases."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import to_sorted_tuples
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.llm.test_passages import extract_passages
from tests.llm.test_simhash import reference_fingerprint
from tickloom.llm import queries, queries_sql
from tickloom.llm.tables import VOCABULARY_FILE

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def run_sql(statement: str, data_dir: str) -> set[tuple]:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return set(connection.sql(statement).fetchall())


def join_with_input(
    result_df, data_dir: str, table_name: str = "documents"
) -> pd.DataFrame:
    input_pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    joined_pdf = input_pdf.merge(
        result_df.toArrow().to_pandas(), on="doc_id", suffixes=("", "_after")
    )
    assert len(joined_pdf) == len(input_pdf)
    return joined_pdf


def test_nearest_embeddings_has_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = run_sql(queries_sql.EXACT_NEAREST_EMBEDDINGS, data_dir)
    actual = to_sorted_tuples(
        queries.nearest_embeddings(spark, data_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.98 * len(
        expected
    )


def test_benchmark_leaks_flags_all_exact_matches_with_few_extras(spark, data_dir):
    exact_matches = run_sql(queries_sql.EXACT_MATCH_CONTAMINATION, data_dir)
    flagged = set(
        to_sorted_tuples(
            queries.benchmark_leaks(spark, data_dir).where("contaminated"), "doc_id"
        )
    )
    assert (
        exact_matches
        and exact_matches <= flagged
        and len(flagged) <= 1.1 * len(exact_matches)
    )


def test_fingerprints_are_hex_encoded(spark, data_dir):
    groups_pdf = join_with_input(
        queries.simhash_groups(spark, data_dir), data_dir
    ).head(100)
    assert list(groups_pdf.fingerprint) == [
        f"{reference_fingerprint(text):016x}" for text in groups_pdf.text
    ]


def test_toxicity_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_pdf = join_with_input(
        queries.toxicity_scores(spark, data_dir), data_dir, "labels"
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored_pdf.doc_id
    ]
    false_positive_rate, recall = (
        scored_pdf[scored_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert false_positive_rate < 0.02 and recall > 0.9


def test_language_detection_is_accurate_on_held_out_documents(spark, data_dir):
    predictions_pdf = join_with_input(
        queries.document_languages(spark, data_dir), data_dir
    )
    assert list(predictions_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in predictions_pdf.doc_id
    ]
    assert (predictions_pdf.lang == predictions_pdf.lang_pred)[
        predictions_pdf.held_out
    ].mean() > 0.98


def test_url_rules_take_precedence_and_most_unmatched_urls_are_allowed(spark, data_dir):
    verdicts = to_sorted_tuples(
        queries.url_verdicts(spark, data_dir).drop("block_score", "host_words")
    )
    rule_matches = {row for row in verdicts if row[3]}
    assert rule_matches == run_sql(queries_sql.URLS_DECIDED_BY_RULES, data_dir)
    unmatched_counts = Counter(verdict for *_, rule, verdict in verdicts if not rule)
    assert unmatched_counts["allow"] > 0.9 * unmatched_counts.total()


def test_passage_deduplication_removes_all_repeats_and_only_previously_seen_text(
    spark, data_dir
):
    def get_shingles(text: str) -> list[tuple]:
        tokens = text.lower().split()
        return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]

    deduped_pdf = join_with_input(
        queries.repeated_passages(spark, data_dir), data_dir
    ).sort_values("doc_id")
    counts_before, counts_after = (
        Counter(passage for text in texts for passage in extract_passages(text))
        for texts in (deduped_pdf.text, deduped_pdf.text_after)
    )
    assert max(counts_before.values()) > max(counts_after.values()) == 1
    assert (deduped_pdf.text == deduped_pdf.text_after).equals(~deduped_pdf.has_repeat)
    seen = set()
    for row in deduped_pdf.itertuples():
        for span in row.removed_spans:
            span_shingles = get_shingles(row.text[span["start"] : span["end"]])
            assert (
                len(span_shingles) >= 46
                and np.mean([shingle in seen for shingle in span_shingles]) >= 0.8
            )
        seen.update(get_shingles(row.text))


def test_token_digests_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )
    for row in join_with_input(
        queries.token_digests(spark, data_dir), data_dir
    ).itertuples():
        token_ids = np.array(
            tokenizer.encode(row.text, add_special_tokens=False).ids, "<u4"
        )
        assert (row.n_tokens, row.ids_sha256) == (
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_applies_all_stages(spark, tmp_path, empty):
    passage = generate_text(60, "passage")
    benchmark_text = generate_text(20, "item")
    clean_rows = [(n, generate_text(200, n)) for n in range(20)] + [
        (20, f"{generate_text(200, 20)} {passage}")
    ]
    dirty_rows = [
        clean_rows[0],
        (30, clean_rows[1][1]),
        (31, None),
        (32, ""),
        (33, "1 2 3"),
        (None, clean_rows[2][1]),
    ]
    dirty_rows += [
        (34, f"{generate_text(200, 34)} {benchmark_text}"),
        (35, f"{passage} {generate_text(200, 35)}"),
    ]
    rows = (
        []
        if empty
        else [
            (*row, "ka" if row[0] else None, None, None)
            for row in clean_rows + dirty_rows
        ]
    )
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "score", "leaks", "removed_chars"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = table(spark, [(1, benchmark_text)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_docs = [] if empty else [*clean_rows, (35, generate_text(200, 35))]
    assert result_df.columns == [
        *docs_df.columns,
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    actual = to_sorted_tuples(result_df, "doc_id", "text", "n_chars", "round_trip")
    assert actual == [(doc_id, text, len(text), True) for doc_id, text in expected_docs]
