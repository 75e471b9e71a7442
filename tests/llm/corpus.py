"""Helpers for building small synthetic text corpora."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ("ka", "ki", "ku", "ta", "to", "mi", "na", "shi", "ro", "ya"),
    "br": ("brem", "dorf", "schl", "ung", "ver", "eck", "öl", "zw", "pf", "ach"),
    "ou": ("eau", "oui", "qué", "lle", "ien", "ç", "aux", "je", "ère", "vo"),
}


def words(num_words: int, seed: object, language: str = "ka") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object, language: str = "ka") -> str:
    return " ".join(words(num_words, seed, language))


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, coalesced to two partitions."""
    struct_array = pa.array(rows, to_arrow_type(StructType.fromDDL(schema)))
    return spark.createDataFrame(
        pa.table(struct_array.flatten(), struct_array.type.names)
    ).coalesce(2)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with conflict-prone names and a map type, which cannot be sorted or grouped."""
    map_col = create_map(lit("kept"), lit(1))
    return df.withColumns(
        dict.fromkeys(["row", "doc", "version", "a.b", *names], map_col)
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.toArrow().to_pylist()}
