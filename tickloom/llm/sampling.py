"""Size-limited stratified sampling of labelled texts for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, length, row_number, xxhash64

from tickloom.session import checkpoint_df

_SAMPLE_ORDER = ["turn", "label", "version"]


def collect_stratified_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_chars: int
) -> pa.Table:
    """Sample untruncated texts from ``docs`` with their ``label`` from ``labels`` (doc_id, label).

    Classes are sampled round-robin, each ordered by id hash, up to ``max_rows`` ids or
    ``max_chars`` characters. The sample is therefore as balanced as the labels allow and is
    independent of partitioning. Null ids, null labels, empty texts and texts longer than half of
    ``max_chars`` are excluded. Texts are deduplicated within each label.

    The texts are scanned once, and each broadcast is limited to ``max_rows`` rows.
    """
    labels = labels.select("doc_id", "label").dropna().join(docs, "doc_id", "left_semi")
    class_rank = row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
    )
    ranked = _prefilter_labels(checkpoint_df(labels.distinct()), max_rows).withColumn(
        "turn", class_rank
    )
    sampled_labels = ranked.orderBy("turn", "label").limit(max_rows)
    texts = checkpoint_df(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("label", "text")
        .agg(F.min("turn").alias("turn"))
        .withColumns({"version": xxhash64("text"), "chars": length("text")})
    )
    lengths = texts.select(*_SAMPLE_ORDER, "chars").filter(
        col("chars").between(1, max_chars // 2)
    )
    within_limit = F.sum("chars").over(Window.orderBy(_SAMPLE_ORDER)) <= max_chars
    selected = (
        lengths.orderBy(_SAMPLE_ORDER)
        .limit(max_rows)
        .withColumn("fits", within_limit)
        .filter("fits")
    )
    sample = texts.join(broadcast(selected), _SAMPLE_ORDER, "left_semi").toArrow()
    return sample.sort_by([(name, "ascending") for name in _SAMPLE_ORDER]).select(
        ["text", "label"]
    )


def _prefilter_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Select candidates for the first ``max_rows`` rows without ranking an entire class.

    Hashes are uniformly distributed, so a row's rank can be estimated from its hash and class size.
    """
    class_sizes = (
        labels.groupBy("label").count().orderBy(desc("count"), "label").limit(max_rows)
    )
    estimated_rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count")
    with_class_size = labels.join(broadcast(class_sizes), "label")
    return with_class_size.orderBy(estimated_rank, "label", "doc_id").limit(
        2 * max_rows + 64
    )
