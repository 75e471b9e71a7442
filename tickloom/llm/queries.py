"""Predefined corpus queries over a directory of input tables, each taking ``(spark, data_dir)``."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, regexp_replace, sha2, size

from tickloom.llm import bpe
from tickloom.llm.columns import apply_in_chunks
from tickloom.llm.decontamination import mark_leaks
from tickloom.llm.language import fit_languages, identify_languages
from tickloom.llm.neighbours import build_index, find_nearest_neighbours
from tickloom.llm.passages import remove_duplicate_passages
from tickloom.llm.simhash import find_near_duplicate_groups
from tickloom.llm.tables import load_default_vocabulary, read_table
from tickloom.llm.toxicity import fit_toxicity, score_toxicity
from tickloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    count_words,
    classify_urls,
    build_rule_table,
)

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), count=20
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate exact or near matches of benchmark items in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return mark_leaks(docs, benchmark).select(
        "doc_id", "contaminated", size("leaks").alias("n_leaks"), "leaks"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = _fold_id(5) == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(3) == 1
    )
    predictions = identify_languages(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the URL classifier.

    Host names are segmented using word counts from the pages' own text.
    """
    pages = read_table(spark, data_dir, "pages")
    word_counts = count_words(
        pages.select(regexp_replace("html", "<[^<>]*+>", " ").alias("text"))
    )
    classified = classify_urls(
        pages.select("page_id", "url"), build_rule_table(spark, URL_RULES), word_counts
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score", "host_words"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report what was removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_passages(docs).withColumn(
        "has_repeat", col("removed_chars") > 0
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        apply_in_chunks("token_ids", lambda: _hash_token_ids, "string").alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _fold_id(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so that any engine can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % num_folds


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    packed = (ids.values.to_numpy().astype("<u4") for ids in lists)
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in packed])
