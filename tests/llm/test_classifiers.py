import random

import numpy as np
import pytest

from tests.compare import records, to_sorted_tuples
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tickloom.llm.language import (
    fit_languages,
    identify_languages,
    filter_known_languages,
)
from tickloom.llm.sampling import collect_stratified_sample
from tickloom.llm.toxicity import fit_toxicity, score_toxicity

LANGUAGES = list(SYLLABLES)
LABELLED_SCHEMA = "doc_id long, text string, lang string"
TOXIC_LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic stand-ins for toxic words.
INSULTS = ("grumblewart", "snivelpox", "dunderfluff")


def generate_toxic_text(seed: int, insults=INSULTS) -> str:
    tokens = words(150, seed)
    rng = random.Random(seed)
    for _ in range(4):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (n, generate_text(60, n, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(150)
    ]
    edge_cases = [
        (None, "kaka", "ka"),
        (200, None, "ka"),
        (201, "123", "xx"),
        (202, "toto", None),
    ]
    return fit_languages(
        with_conflicting_columns(
            table(spark, [*rows, *edge_cases, rows[0]], LABELLED_SCHEMA), "label"
        )
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        (n, generate_text(150, n) if n % 5 else generate_toxic_text(n))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(302)] + [
        (1, None),
        (None, 1),
        (0, 1),
        (2, 7),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, (300, None)]), "toxic", "label", "turn"
    )
    return fit_toxicity(docs, table(spark, labels, TOXIC_LABELS_SCHEMA))


def test_identifies_language_of_held_out_texts(spark, languages):
    sizes = [4, 20, 300] * 20 + [100_000]
    rows = [
        (n, generate_text(size, -n, LANGUAGES[n // 3 % 3]))
        for n, size in enumerate(sizes)
    ]
    predictions = collect_by_id(identify_languages(documents(spark, rows), languages))
    assert all(
        row["lang_pred"] == LANGUAGES[n // 3 % 3] for n, row in predictions.items()
    )
    assert all(0.5 < row["score"] <= 1 for row in predictions.values())


def test_language_is_undetermined_for_texts_without_letters(spark, languages):
    docs = with_conflicting_columns(
        documents(spark, enumerate([None, "", "12 + 3 😀"])), "score", "LANG_PRED"
    )
    assert (
        to_sorted_tuples(identify_languages(docs, languages), "lang_pred", "score")
        == [("und", 0)] * 3
    )


def test_language_score_is_independent_of_adjacent_rows(spark, languages):
    texts = [
        "kami toro",
        "",
        "kami toro",
        "a",
        "eau oui",
        "kami toro",
        None,
        "kami toro",
    ]
    scored = identify_languages(documents(spark, enumerate(texts)), languages)
    assert np.ptp(to_sorted_tuples(scored.filter("text = 'kami toro'"), "score")) < 1e-6


def test_filter_keeps_only_known_languages(spark, languages):
    # The last two texts are synthetic Greek and hex-encoded random bytes.
    texts = [
        generate_text(30, "new"),
        None,
        "42",
        "λορεμ ιψυμ δολορ σιτ αμετ φερρι γραεκο ωισι ζριλ",
    ]
    texts.append(random.Random(0).randbytes(300).hex())
    filtered_df = filter_known_languages(documents(spark, enumerate(texts)), languages)
    assert to_sorted_tuples(filtered_df) == [(0, texts[0])]


def test_classifies_held_out_toxic_and_clean_texts(spark, toxicity):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(150, n))
        for n in range(1000, 1100)
    ]
    scored = score_toxicity(documents(spark, rows), toxicity)
    assert to_sorted_tuples(scored, "doc_id", "predicted") == [
        (n, n % 2) for n, _ in rows
    ]


def test_toxicity_detects_unseen_misspellings(spark, toxicity):
    rows = [
        (n, generate_toxic_text(n, ("grumblewartt", "snivelp0x", "dundderfluff")))
        for n in range(20)
    ]
    assert set(
        to_sorted_tuples(score_toxicity(documents(spark, rows), toxicity), "predicted")
    ) == {(1,)}


def test_toxicity_scores_full_text_and_treats_empty_text_as_clean(spark, toxicity):
    text_with_toxic_suffix = f"{generate_text(100_000, 1)} {' '.join(INSULTS * 1000)}"
    docs = with_conflicting_columns(
        documents(spark, enumerate([None, "", "?!", text_with_toxic_suffix])), "score"
    )
    scored = collect_by_id(score_toxicity(docs, toxicity))
    assert [scored[n]["predicted"] for n in range(4)] == [0, 0, 0, 1]
    assert 0 <= scored[0]["score"] == scored[1]["score"] == scored[2]["score"]


@pytest.mark.parametrize("labels, predicted", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs = documents(spark, [(1, "some text"), (2, "other words")])
    scored = score_toxicity(
        docs, fit_toxicity(docs, table(spark, labels, TOXIC_LABELS_SCHEMA))
    )
    assert to_sorted_tuples(scored, "predicted") == [(predicted,)] * 2


def test_handles_empty_training_and_scoring_input(spark, toxicity):
    empty_model = fit_languages(table(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "a"), (2, "")])
    assert (
        to_sorted_tuples(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert to_sorted_tuples(filter_known_languages(docs, empty_model)) == [(1, "a")]
    assert records(score_toxicity(documents(spark, []), toxicity)) == []


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = documents(spark, [(n, f"text {n:05d}") for n in range(3000)])
    labels = docs.selectExpr("doc_id", "doc_id % 100 = 0 AS label")
    row_limited_sample = collect_stratified_sample(docs, labels, 40, 10**6)
    assert sorted(row_limited_sample["label"].to_pylist()) == [False] * 20 + [True] * 20
    assert (
        collect_stratified_sample(docs.repartition(5), labels, 40, 100)
        == row_limited_sample[:10]
    )
