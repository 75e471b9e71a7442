"""Loaders for the corpus tables and the default vocabulary used by the predefined jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.bpe import Vocabulary
from tickloom.sources.inputs import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.from_file(Path(tokenizer_dir, VOCABULARY_FILE))
