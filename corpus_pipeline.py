"""Filter documents by language, deduplicate, decontaminate and tokenize them.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve their input columns. Every stage accepts empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.llm import bpe
from tickloom.llm.decontamination import drop_leaks
from tickloom.llm.language import fit_languages, filter_known_languages
from tickloom.llm.passages import deduplicate_passages
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.tables import load_default_vocabulary, read_table
from tickloom.session import build_session, new_scratch_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    return filter_known_languages(docs, fit_languages(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars``."""
    return deduplicate_passages(docs).withColumn("n_chars", length("text").cast("long"))


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text)."""
    return bpe.encode(docs, load_default_vocabulary(), verify=True)


STAGES = [
    ("language_id", known_languages),
    ("simhash_near_dedup", distinct_documents),
    ("substring_dedup", distinct_passages),
    ("decontamination", unleaked_documents),
    ("bpe", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
