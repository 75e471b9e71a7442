import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import records
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns
from tickloom.llm import bpe
from tickloom.llm.pieces import pretokenize
from tickloom.llm.tables import VOCABULARY_FILE, load_default_vocabulary

SPECIAL_TOKEN = "<|endoftext|>"
FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "\0",
    "a",
    "é",
    "7",
    "½",
    "!",
    "😀",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_default_vocabulary()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_pretokenize_matches_reference_tokenizer(library, vocabulary, texts):
    split = library.pre_tokenizer.pre_tokenize_str
    expected = [[text[start:end] for _, (start, end) in split(text)] for text in texts]
    assert pretokenize(pa.array(texts), vocabulary.kinds, []).to_pylist() == expected


def test_encode_matches_reference_tokenizer_and_round_trips(spark, library, vocabulary):
    edge_cases = [
        None,
        "",
        " ",
        "a" * 5001,
        "=" * 999,
        f"it's {SPECIAL_TOKEN} x{SPECIAL_TOKEN}{SPECIAL_TOKEN}'s  ",
    ]
    texts = [
        *edge_cases,
        "".join(FRAGMENTS) * 3,
        generate_text(600_000, 1, "br"),
        "twice",
        "twice",
    ]
    docs = with_conflicting_columns(
        documents(spark, [(1, text) for text in texts]), "token_ids", "decoded"
    )
    rows = records(bpe.decode(bpe.encode(docs, vocabulary, verify=True), vocabulary))
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == expected and row["n_tokens"] == len(expected)
        assert row["decoded"] == (row["text"] or "") and row["round_trip"]


def test_special_tokens_encode_as_plain_text_when_disabled(spark, vocabulary):
    [row] = records(
        bpe.encode(
            documents(spark, [(1, SPECIAL_TOKEN)]), vocabulary, special_tokens=False
        )
    )
    assert (
        row["n_tokens"] > 1
        and vocabulary.special[SPECIAL_TOKEN] not in row["token_ids"]
    )


def test_decode_matches_reference_tokenizer_on_malformed_input(
    spark, library, vocabulary
):
    truncated_ids = library.encode("😀").ids[:1]
    df = table(
        spark,
        [(truncated_ids,), ([64, None, -5, 10**6, 65],), (None,)],
        "token_ids array<int>",
    )
    decoded = [row["decoded"] for row in records(bpe.decode(df, vocabulary))]
    assert decoded == [library.decode(truncated_ids), "ab", ""]


def test_encode_handles_empty_input(spark, vocabulary):
    assert records(bpe.encode(documents(spark, []), vocabulary)) == []


def test_rejects_vocabulary_with_normalizer(library):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(json.loads(library.to_str()) | {"normalizer": {"type": "NFC"}})
