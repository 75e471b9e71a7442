"""Substring deduplication: remove passages that already appear in an earlier document.

1. For each hash function, the Cartesian tree of a document's shingle hashes groups all its
   passages into a few compact windows of equal min-hash.
2. Each window is linked to the earliest document with its signature, so a passage with a million
   copies produces a million links instead of all pairs. Its windows are spread across many tasks.
3. An interval join finds candidate ranges where enough hash functions agree on the source location.
   The source's shingles are then fetched to verify the similarity.
4. Boilerplate can divert a passage's links to documents other than its true source. Every
   potentially affected passage is checked for exact duplicates using its own hash.
5. Near-duplicates can be missed in the same way, so windows that still have retained words are
   prefiltered in linear time against the combined shingles of all earlier documents sharing them.
6. The few remaining windows are compared with each of those documents in tiles of bounded size. A
   tile compares whole runs of windows and emits only matching words, so pairs are not materialized.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tickloom.functions.columns import with_pushdown_barrier
from tickloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    mark_run_starts,
    merge_intervals,
    sizes_to_offsets,
    sizes_to_parent_indices,
)
from tickloom.llm.columns import document_key, pack_rows, iter_chunk_slices, unpack_rows
from tickloom.llm.compact_windows import (
    PassageMatchConfig,
    align_shingles,
    find_candidate_ranges,
    build_compact_windows,
    find_covered_ranges,
    find_matching_passages,
    find_exact_passages,
)
from tickloom.llm.crowded_windows import (
    OCCURRENCE_DTYPE,
    Excerpts,
    merge_occurrences,
    compare_excerpts,
    find_hot_windows,
    prefilter_windows,
    sightings,
)
from tickloom.llm.words import (
    NON_SPACE,
    WordTokenizer,
    TokenizedTexts,
    rolling_hashes,
    decode_strings,
)
from tickloom.operators.joins import skew_join_with_counts
from tickloom.session import checkpoint_with_shuffle_cleanup

Batches = Iterator[pa.RecordBatch]

# Shingles per source block. Each block is fetched once, however many documents request it.
_BLOCK = 64

# Target number of a leader's excerpts per tile. Tiles hold fewer if the excerpts are long.
_TILE = 1024
_TILE_SHINGLES = 1 << 19

# Word states. State 0 is used for padding and for words removed only by the exact-duplicate check.
_UNCUT, _VERIFIED = 1, 2

# Rows with the same id but different text are always treated as separate documents.
_KEY = ["doc", "version"]
_SOURCE = ["source", "source_version"]

_WINDOWS = (
    "doc long, version long, signature long, start int, end int, anchor int, ambiguous boolean, "
    "opens boolean"
)
_WINDOW = pa.struct(
    {"signature": pa.int64()} | dict.fromkeys(["start", "end", "anchor"], pa.int32())
)
_RANGE = dict.fromkeys(["start", "end"], pa.int32())
_EXCERPT = {"leader": pa.int64(), **_RANGE, "windows": pa.list_(_WINDOW)}
_CROWDED = _EXCERPT | dict.fromkeys(["run_start", "run_end"], pa.int32())
_LEADS = pa.schema(
    dict.fromkeys([*_KEY, *_SOURCE], pa.int64())
    | dict.fromkeys(["source_start", "source_end"], pa.int32())
    | _CROWDED
)
_SIGHTINGS = pa.schema(
    {
        "leader": pa.int64(),
        "tile": pa.int32(),
        "part": pa.int32(),
        "sightings": pa.binary(),
    }
)
_RUNS = pa.schema(
    dict.fromkeys(_KEY, pa.int64()) | _EXCERPT | {"is_target": pa.bool_()}
)
_MATCHES = pa.schema(dict.fromkeys(_KEY, pa.int64()) | _RANGE)
_BLOCKS = pa.schema(
    {**dict.fromkeys([*_SOURCE, "block"], pa.int64()), "shingles": pa.binary()}
)
_MARKS = (
    "doc long, version long, passage long, spans array<struct<start long, end long>>"
)
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CUT = pa.struct({"text": pa.string(), "chars": pa.int64(), "spans": pa.list_(_SPAN)})


def remove_duplicate_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove passages that match one in a document with a lower ``doc_id``, keeping every row.

    Adds ``removed_chars`` and ``removed_spans``, the half-open code point ranges removed from the
    original ``text``. Words are split on whitespace and compared in lowercase. Exact duplicate
    detection is not probabilistic. A minimum-length passage at the default similarity threshold is
    compared with its source with 97% probability (higher for longer passages), regardless of which
    other documents contain parts or variants of it.

    Repetition within a document is preserved. Rows with the same id are not compared with each
    other, so duplicate rows get the same result. Rows with a null id are ordered last. Null, empty
    and short texts are unchanged. Task memory scales only with the longest text in the task.
    """
    return unpack_rows(
        _with_removals(docs, rule),
        text=coalesce("cut.text", "row.text"),
        removed_chars=col("cut.chars"),
        removed_spans=col("cut.spans"),
    )


def deduplicate_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Like ``remove_duplicate_passages``, but add no columns and drop rows that lose all words."""
    retained_df = _with_removals(docs, rule).where(
        col("cut.text").isNull() | col("cut.text").rlike(r"\S")
    )
    return unpack_rows(retained_df, text=coalesce("cut.text", "row.text"))


def _with_removals(docs: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return each packed ``row`` with a ``cut`` struct whose text is null if nothing was removed."""
    keyed_docs = pack_rows(docs, **document_key())
    candidates = checkpoint_with_shuffle_cleanup(
        _find_candidates(keyed_docs.select(*_KEY, "row.text"), rule)
    )
    profiles = checkpoint_with_shuffle_cleanup(
        _build_profiles(keyed_docs, candidates, rule)
    )
    matches = checkpoint_with_shuffle_cleanup(
        _matches(
            profiles,
            checkpoint_with_shuffle_cleanup(_find_candidate_runs(profiles, rule)),
            rule,
        )
    )
    matched_ranges = matches.groupBy(_KEY).agg(
        collect_list(struct(*_RANGE)).alias("work")
    )
    first_pass_marks = profiles.where("spans IS NOT NULL").select(*_KEY, "spans")
    marks = first_pass_marks.unionByName(
        _join_document_texts(keyed_docs, matched_ranges)
        .mapInArrow(_word_ranges_to_marks, _MARKS)
        .drop("passage")
    )
    marked_docs = keyed_docs.join(_aggregate_spans(marks), _KEY, "left")
    affected_text = when(col("spans").isNotNull(), col("row.text"))
    removal = arrow_udf(_remove_spans, from_arrow_type(_CUT))(affected_text, "spans")
    return with_pushdown_barrier(marked_docs.select("row", removal.alias("cut")), "cut")


def _find_candidates(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Find ranges to verify against a ``source``, or to check for exact duplicates if it is null.

    Rows with a ``leader`` instead describe excerpts that contain hot windows.
    """
    windows = texts.mapInArrow(partial(_generate_windows, rule=rule), _WINDOWS)
    containing_doc = when(col("opens"), col("doc"))
    earliest_sources = checkpoint_with_shuffle_cleanup(
        windows.groupBy("signature")
        .agg(
            F.min("doc").alias("source"),
            min_by("version", containing_doc).alias("source_version"),
            min_by("anchor", containing_doc).alias("source_anchor"),
            count(containing_doc).alias("holders"),
            count("*").alias("count"),
            (count("*") > 2).alias("crowded"),
        )
        .where("holders > 1")
        .drop("holders")
    )
    counts = earliest_sources.select("signature", "count")
    salt = F.hash(*_KEY, spark_partition_id())
    shift = expr("source_anchor - anchor").alias("shift")
    is_diverted = expr("source < doc OR source_version != version OR ambiguous").alias(
        "diverted"
    )
    window_cols = ["start", "end", "signature", "anchor", "crowded"]
    link = struct(*window_cols, *_SOURCE, shift, is_diverted)
    return (
        skew_join_with_counts(windows, earliest_sources.drop("count"), counts, salt)
        .groupBy(_KEY)
        .agg(collect_set(link).alias("links"))
        .mapInArrow(partial(_join_intervals, rule=rule), from_arrow_schema(_LEADS))
    )


def _build_profiles(
    keyed_docs: DataFrame, candidates: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Collect each document's confirmed duplicate ``spans`` and hot-window ``excerpts``.

    Documents with excerpts also get ``shingles`` and word ``states``, padded on both sides.
    """
    verification_inputs = _build_verification_inputs(
        keyed_docs, candidates.where("leader IS NULL"), rule
    )
    marks = _join_document_texts(keyed_docs, verification_inputs).mapInArrow(
        partial(_verify_candidates, rule=rule), _MARKS
    )
    # Later copies of an identical text are exact duplicates and are redundant as sources.
    hot_excerpts = candidates.where("leader IS NOT NULL").groupBy("version", *_CROWDED)
    hot_excerpts = checkpoint_with_shuffle_cleanup(
        hot_excerpts.agg(F.min("doc").alias("doc"))
    )
    leader_sizes = hot_excerpts.groupBy("leader").agg(
        count("*").alias("count"), _count_tiles().alias("tiles")
    )
    excerpts = _with_tiles(hot_excerpts, leader_sizes.where("count > 1")).groupBy(_KEY)
    excerpts = excerpts.agg(collect_list(struct(*_CROWDED, "tiles")).alias("excerpts"))
    duplicates = _filter_duplicate_marks(
        marks.withColumn("is_verified", col("passage").isNull())
    )
    verified_spans = F.first(when(col("is_verified"), col("spans")), True).alias(
        "verified"
    )
    profile_inputs = _aggregate_spans(duplicates, verified_spans).join(
        excerpts, _KEY, "outer"
    )
    texts = _join_document_texts(
        keyed_docs,
        profile_inputs.withColumn("work", struct("spans", "verified", "excerpts")),
    )
    schema = (
        f"{texts.select(*_KEY, 'work').schema.toDDL()}, shingles binary, states binary"
    )
    return (
        texts.withColumn("text", when(col("work.excerpts").isNotNull(), col("text")))
        .mapInArrow(partial(_profile_batches, rule=rule), schema)
        .select(*_KEY, "work.*", "shingles", "states")
    )


def _find_candidate_runs(profiles: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Find each leader's runs whose ``windows`` pass the prefilter as a target or as a source.

    A leader's tiles exchange their distinct shingles through a shuffle.
    """
    hot_excerpts = profiles.select(*_KEY, "shingles", "states", inline("excerpts"))
    hot_excerpts = hot_excerpts.withColumn(
        "tile", pmod(xxhash64(*_KEY, "start"), "tiles").cast("int")
    )
    excerpts_agg = collect_list(_slice_excerpt(rule, "run_start", "run_end")).alias(
        "holders"
    )
    tiles = hot_excerpts.groupBy("leader", "tile", "tiles").agg(excerpts_agg)
    schema = from_arrow_schema(_SIGHTINGS)
    cross_tile_occurrences = (
        tiles.where("tiles > 1")
        .mapInArrow(partial(_partition_occurrences, rule=rule), schema)
        .groupBy("leader", "part")
        .applyInArrow(_exchange_occurrences, schema)
        .groupBy("leader", "tile")
        .agg(collect_list("sightings").alias("elsewhere"))
    )
    tiles = hot_excerpts.groupBy("leader", "tile").agg(
        excerpts_agg, F.max("tiles").alias("tiles")
    )
    return (
        tiles.join(cross_tile_occurrences, ["leader", "tile"], "left")
        .mapInArrow(partial(_prefilter_tiles, rule=rule), from_arrow_schema(_RUNS))
        .groupBy(*_KEY, "leader", *_RANGE, "is_target")
        .agg(flatten(collect_list("windows")).alias("windows"))
    )


def _matches(
    profiles: DataFrame, runs: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Compare each target tile with each source tile and return the matching word ranges."""
    is_target = col("is_target")
    leader_sizes = runs.groupBy("leader").agg(
        count("*").alias("count"),
        _count_tiles(is_target).alias("targets"),
        _count_tiles(~is_target).alias("sources"),
    )
    runs = _with_tiles(runs, leader_sizes.where("targets > 0 AND sources > 0"))
    runs = runs.join(profiles.select(*_KEY, "shingles", "states"), _KEY)
    excerpt = _slice_excerpt(rule, "is_target").alias("holder")
    runs = runs.select("leader", "is_target", "targets", "sources", excerpt)
    for side, is_on_side in (("targets", is_target), ("sources", ~is_target)):
        assigned_tile = array(
            pmod(xxhash64(*(f"holder.{name}" for name in [*_KEY, "start"])), side)
        )
        all_tiles = sequence(lit(0), col(side) - 1)
        runs = runs.withColumn(
            side, explode(when(is_on_side, assigned_tile).otherwise(all_tiles))
        )
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    tile_pair_keys = ["leader", "targets", "sources"]
    return (
        runs.repartition(
            int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *tile_pair_keys,
        )
        .groupBy(tile_pair_keys)
        .agg(collect_list("holder").alias("holders"))
        .mapInArrow(partial(_compare_tiles, rule=rule), from_arrow_schema(_MATCHES))
        .distinct()
    )


def _count_tiles(condition: Column | bool = True) -> Column:
    """Count the tiles needed for a group's excerpts that satisfy ``condition``."""
    size = when(lit(condition), expr("end - start"))
    return ceil(greatest(count(size) / _TILE, F.sum(size) / _TILE_SHINGLES)).cast("int")


def _with_tiles(excerpts: DataFrame, leader_sizes: DataFrame) -> DataFrame:
    """Inner-join excerpts to ``leader_sizes`` on leader, adding its columns except ``count``."""
    leader_sizes = checkpoint_with_shuffle_cleanup(leader_sizes)
    return skew_join_with_counts(
        excerpts,
        leader_sizes.drop("count"),
        leader_sizes["leader", "count"],
        F.hash(*_KEY),
    )


def _slice_excerpt(rule: PassageMatchConfig, *kept: str) -> Column:
    """Slice a profile from ``start`` to ``end``, with ``rule.reach`` context on either side."""
    start = col("start")
    size = expr("end - start") + 2 * rule.reach
    shingles = substring("shingles", 4 * start + 1, 4 * size).alias("shingles")
    states = substring("states", start + 1, size).alias("states")
    return struct(*_KEY, "start", "windows", shingles, states, *kept)


def _aggregate_spans(marks: DataFrame, *extra_aggs: Column) -> DataFrame:
    return marks.groupBy(_KEY).agg(
        flatten(collect_set("spans")).alias("spans"), *extra_aggs
    )


def _build_verification_inputs(
    keyed_docs: DataFrame, candidates: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Collect each document's candidate ranges and their source shingles into a ``work`` column."""
    blocks = sequence(
        *(expr(f"source_{bound} div {_BLOCK}") for bound in ("start", "end"))
    )
    requests = candidates.select(
        *_KEY, "start", "end", *_SOURCE, explode(blocks).alias("block")
    )
    requested_blocks = (
        requests.groupBy(_SOURCE).agg(collect_set("block")).toDF(*_KEY, "work")
    )
    fetch_shingles = partial(_fetch_source_shingles, rule=rule)
    source_blocks = _join_document_texts(keyed_docs, requested_blocks).mapInArrow(
        fetch_shingles, from_arrow_schema(_BLOCKS)
    )
    exact_candidates = candidates.where("source IS NULL").select(*_KEY, "start", "end")
    work_item = struct("start", "end", *_SOURCE, "block", "shingles")
    return (
        skew_join_with_counts(
            requests,
            source_blocks,
            requests.groupBy(*_SOURCE, "block").count(),
            F.hash(*_KEY),
        )
        .unionByName(exact_candidates, allowMissingColumns=True)
        .groupBy(_KEY)
        .agg(sort_array(collect_list(work_item)).alias("work"))
    )


def _join_document_texts(keyed_docs: DataFrame, work_df: DataFrame) -> DataFrame:
    """Join each row of ``work_df`` to its document text.

    The generator prevents column pruning, keeping the whole row in the join. All joins with the
    documents then have the same input, so Spark reuses a single shuffle.
    """
    joined = keyed_docs.join(work_df, _KEY).withColumn("row", expr("stack(1, row)"))
    return joined.select(*_KEY, "row.text", "work")


def _filter_duplicate_marks(marks: DataFrame) -> DataFrame:
    """Keep verified marks and marks whose ``passage`` also appears in an earlier document.

    A document has one mark per passage. Copies are salted into one bucket per task, and only the
    earliest of each bucket are then compared, which limits skew even for the hottest passage.
    """
    doc_hash = xxhash64(*_KEY)
    for num_salts in (
        int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        1,
    ):
        passage_window = Window.partitionBy(
            coalesce("passage", doc_hash), pmod(doc_hash, num_salts)
        )
        is_earliest = col("doc") == F.min("doc").over(passage_window)
        marks = marks.withColumn("passage", when(is_earliest, col("passage")))
    return marks.where("passage IS NULL")


@cache
def _get_splitter() -> WordTokenizer:
    """Return the worker's cached tokenizer, whose tables cost more to build than a small task."""
    return WordTokenizer(NON_SPACE)


def _tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    """Yield chunks of rows with their tokenized texts, skipping consecutive duplicate rows."""
    tokenizer = _get_splitter()
    for batch in batches:
        batch = batch.filter(
            mark_run_starts(*(batch[name].to_numpy() for name in _KEY))
        )
        for chunk in iter_chunk_slices(batch["text"]):
            yield batch[chunk], tokenizer.split(batch["text"][chunk])


def _take_keys(rows: pa.RecordBatch, indices: np.ndarray) -> dict[str, pa.Array]:
    return {name: rows[name].take(indices) for name in _KEY}


def _struct_to_numpy(structs: pa.StructArray) -> dict[str, np.ndarray]:
    return {
        name: structs.field(name).to_numpy(zero_copy_only=False)
        for name in structs.type.names
    }


def _hash_shingles_32(hashes: np.ndarray, rule: PassageMatchConfig) -> np.ndarray:
    """Compute 32-bit shingle hashes, which are sufficient for comparing a pair of passages."""
    return (rolling_hashes(hashes, rule.shingle_words) >> 32).astype(np.uint32)


def _generate_windows(batches: Batches, rule: PassageMatchConfig) -> Batches:
    for rows, words in _tokenize_batches(batches):
        shingles = rolling_hashes(words.hashes(), rule.shingle_words)
        windows = build_compact_windows(shingles, words.firsts, rule)
        yield pa.record_batch(_take_keys(rows, windows.pop("text")) | windows)


def _join_intervals(batches: Batches, rule: PassageMatchConfig) -> Batches:
    for batch in batches:
        doc_ids, links = batch["doc"].to_numpy(), _struct_to_numpy(
            batch["links"].flatten()
        )
        links["text"] = sizes_to_parent_indices(
            batch["links"].value_lengths().to_numpy()
        )
        has_earlier_source = links["source"] < doc_ids[links["text"]]
        source_candidates = find_candidate_ranges(
            {name: links[name][has_earlier_source] for name in links}, rule
        )
        # With this many diverted links, too few windows remain to link a later copy to this range.
        diverted_links = {
            name: links[name][links["diverted"]] for name in ("text", "start", "end")
        }
        exact_candidates = find_covered_ranges(
            *diverted_links.values(), rule.hashes - rule.min_votes + 1
        )
        for candidates in (
            source_candidates,
            dict(zip(diverted_links, exact_candidates)),
            find_hot_windows(links, rule),
        ):
            text_idx = candidates.pop("text")
            null_columns = {
                field.name: pa.nulls(len(text_idx), field.type) for field in _LEADS
            }
            yield pa.record_batch(
                null_columns | _take_keys(batch, text_idx) | candidates
            )


def _profile_batches(batches: Batches, rule: PassageMatchConfig) -> Batches:
    for rows, words in _tokenize_batches(batches):
        states = _compute_word_states(
            words, rows["work"].field("spans"), rows["work"].field("verified")
        )
        shingles = np.maximum(_hash_shingles_32(words.hashes(), rule), 1)
        columns = {"shingles": [None] * len(rows), "states": [None] * len(rows)}
        for row_idx in np.flatnonzero(np.diff(words.firsts)):
            start, end = words.firsts[row_idx : row_idx + 2]
            doc_arrays = (
                shingles[start : end - rule.shingle_words + 1],
                states[start:end],
            )
            for column, values in zip(columns.values(), doc_arrays):
                padded = np.zeros(end - start + 2 * rule.reach, values.dtype)
                padded[rule.reach :][: len(values)] = values
                column[row_idx] = padded.tobytes()
        columns = {
            name: pa.array(column, pa.binary()) for name, column in columns.items()
        }
        yield pa.record_batch({name: rows[name] for name in [*_KEY, "work"]} | columns)


def _compute_word_states(
    words: TokenizedTexts, spans: pa.ListArray, verified_spans: pa.ListArray
) -> np.ndarray:
    """Compute each word's state. A match may still remove the whitespace between adjacent spans."""
    span_ids = _assign_span_ids(words, spans)
    is_boundary = np.zeros(len(span_ids) + 1, bool)
    is_boundary[1:-1] = (span_ids[:-1] > 0) & (span_ids[1:] > span_ids[:-1])
    is_boundary[words.firsts] = False
    is_matchable = (span_ids == 0) | is_boundary[:-1] | is_boundary[1:]
    return np.where(
        _assign_span_ids(words, verified_spans) > 0, _VERIFIED, is_matchable * _UNCUT
    ).astype(np.uint8)


def _assign_span_ids(words: TokenizedTexts, spans: pa.ListArray) -> np.ndarray:
    """Assign each word the increasing id of the merged span containing it, or 0 if there is none."""
    text_idx = sizes_to_parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    text_starts = words.origins[text_idx]
    text_ends = words.origins[text_idx + 1]
    merged_spans = merge_intervals(
        *(
            np.minimum(text_starts + offsets, text_ends)
            for offsets in _struct_to_numpy(spans.flatten()).values()
        )
    )
    boundary_idx = np.searchsorted(
        np.column_stack(merged_spans).ravel(), words.starts, "right"
    )
    return boundary_idx * (boundary_idx & 1)


def _concat_buffers(buffers: pa.Array, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), kind)


def _build_excerpts(excerpt_rows: pa.StructArray, rule: PassageMatchConfig) -> Excerpts:
    offsets = sizes_to_offsets(
        pc.binary_length(excerpt_rows.field("states")).to_numpy()
    )
    windows = _struct_to_numpy(excerpt_rows.field("windows").flatten())
    windows["excerpt"] = sizes_to_parent_indices(
        excerpt_rows.field("windows").value_lengths().to_numpy()
    )
    shifts = (offsets[:-1] + rule.reach - excerpt_rows.field("start").to_numpy())[
        windows["excerpt"]
    ]
    states = _concat_buffers(excerpt_rows.field("states"), np.uint8)
    return Excerpts(
        excerpt_rows.field("doc").to_numpy(),
        offsets,
        _concat_buffers(excerpt_rows.field("shingles"), np.uint32),
        states == _UNCUT,
        states == _VERIFIED,
        windows | {name: windows[name] + shifts for name in ("start", "end", "anchor")},
    )


def _iter_tiles(batches: Batches) -> Iterator[tuple[dict, pa.StructArray]]:
    for batch in batches:
        tile_excerpts = (excerpt_list.values for excerpt_list in batch["holders"])
        yield from zip(batch.drop_columns("holders").to_pylist(), tile_excerpts)


def _partition_occurrences(batches: Batches, rule: PassageMatchConfig) -> Batches:
    for tile, excerpt_rows in _iter_tiles(batches):
        occurrences = merge_occurrences(sightings(_build_excerpts(excerpt_rows, rule)))[
            0
        ]
        partition_ids, offsets = np.unique(
            occurrences["shingle"] * tile["tiles"] >> 32, return_index=True
        )
        partitions = zip(partition_ids.tolist(), np.split(occurrences, offsets[1:]))
        rows = [
            tile | {"part": partition_id, "sightings": partition.tobytes()}
            for partition_id, partition in partitions
        ]
        yield pa.RecordBatch.from_pylist(rows, _SIGHTINGS)


def _exchange_occurrences(part: pa.Table) -> pa.Table:
    """Merge shingle occurrences across tiles and return the records that changed for each tile."""
    occurrences = _concat_buffers(part["sightings"], OCCURRENCE_DTYPE)
    merged, inverse = merge_occurrences(occurrences)
    offsets = (
        np.cumsum(pc.binary_length(part["sightings"]).to_numpy())[:-1]
        // OCCURRENCE_DTYPE.itemsize
    )
    tiles = zip(np.split(occurrences, offsets), np.split(merged.take(inverse), offsets))
    updates = pa.array(
        [combined[combined != local].tobytes() for local, combined in tiles],
        pa.binary(),
    )
    return part.drop_columns("sightings").append_column("sightings", updates)


def _prefilter_tiles(batches: Batches, rule: PassageMatchConfig) -> Batches:
    for tile, excerpt_rows in _iter_tiles(batches):
        excerpts = _build_excerpts(excerpt_rows, rule)
        cross_tile_occurrences = np.frombuffer(
            b"".join(tile["elsewhere"] or []), OCCURRENCE_DTYPE
        )
        masks = prefilter_windows(
            excerpts, cross_tile_occurrences if tile["tiles"] > 1 else None, rule
        )
        for is_target, mask in zip((True, False), masks):
            if not mask.any():
                continue
            excerpt_idx, offsets = np.unique(
                excerpts.windows["excerpt"][mask], return_index=True
            )
            windows = excerpt_rows.field("windows").flatten().filter(mask)
            yield pa.record_batch(
                {
                    **{
                        name: excerpt_rows.field(name).take(excerpt_idx)
                        for name in _KEY
                    },
                    "leader": np.full(len(excerpt_idx), tile["leader"]),
                    **{
                        name: excerpt_rows.field(f"run_{name}").take(excerpt_idx)
                        for name in _RANGE
                    },
                    "windows": to_list_array(windows, np.append(offsets, len(windows))),
                    "is_target": np.full(len(excerpt_idx), is_target),
                }
            )


def _compare_tiles(batches: Batches, rule: PassageMatchConfig) -> Batches:
    for _, excerpt_rows in _iter_tiles(batches):
        is_target = excerpt_rows.field("is_target").to_numpy(zero_copy_only=False)
        if matches := list(
            compare_excerpts(_build_excerpts(excerpt_rows, rule), is_target, rule)
        ):
            excerpt_idx, *bounds = np.array(matches).T
            offsets = excerpt_rows.field("start").to_numpy()[excerpt_idx] - rule.reach
            keys = [excerpt_rows.field(name).take(excerpt_idx) for name in _KEY]
            yield pa.record_batch(
                [*keys, *(offsets + bounds).astype(np.int32)], _MATCHES
            )


def _word_ranges_to_marks(batches: Batches) -> Batches:
    """Convert word ranges to verified removal marks."""
    for rows, words in _tokenize_batches(batches):
        text_idx = sizes_to_parent_indices(rows["work"].value_lengths().to_numpy())
        starts, ends = merge_intervals(
            *(
                text_idx << 32 | offsets
                for offsets in _struct_to_numpy(rows["work"].flatten()).values()
            )
        )
        spans = _to_code_point_spans(
            words, starts >> 32, starts.astype(np.int32), ends.astype(np.int32)
        )
        yield pa.record_batch(
            {
                **{name: rows[name] for name in _KEY},
                "passage": pa.nulls(len(rows), pa.int64()),
                "spans": to_list_array(
                    spans, np.searchsorted(starts >> 32, range(len(rows) + 1))
                ),
            }
        )


def _to_code_point_spans(
    words: TokenizedTexts, text: np.ndarray, first: np.ndarray, after: np.ndarray
) -> pa.Array:
    """Convert word ranges ``[first, after)`` to code point spans within each ``text``."""
    return to_struct_array(
        start=words.starts[words.firsts[text] + first] - words.origins[text],
        end=words.ends[words.firsts[text] + after - 1] - words.origins[text],
    )


def _fetch_source_shingles(batches: Batches, rule: PassageMatchConfig) -> Batches:
    for rows, words in _tokenize_batches(batches):
        hashes, blocks = words.hashes(), []
        for row_idx, row in enumerate(rows.drop_columns("text").to_pylist()):
            shingles = _hash_shingles_32(
                hashes[slice(*words.firsts[row_idx : row_idx + 2])], rule
            )
            source_key = {"source": row["doc"], "source_version": row["version"]}
            blocks += [
                source_key
                | {
                    "block": block,
                    "shingles": shingles[block * _BLOCK :][:_BLOCK].tobytes(),
                }
                for block in row["work"]
                if block * _BLOCK < len(shingles)
            ]
        yield pa.RecordBatch.from_pylist(blocks, _BLOCKS)


def _verify_candidates(batches: Batches, rule: PassageMatchConfig) -> Batches:
    for rows, words in _tokenize_batches(batches):
        hashes = words.hashes()
        marks = [
            _build_marks(
                hashes[slice(*words.firsts[row_idx : row_idx + 2])], candidates, rule
            )
            for row_idx, candidates in enumerate(rows["work"].to_pylist())
        ]
        text_idx = sizes_to_parent_indices([len(starts) for starts, *_ in marks])
        columns = list(map(np.concatenate, zip(*marks)))
        order = np.lexsort((columns[2], text_idx))
        starts, ends, passage_hashes, is_verified = (
            column[order] for column in columns
        )
        spans = _to_code_point_spans(words, text_idx, starts, ends)
        group_starts = np.flatnonzero(mark_run_starts(text_idx, passage_hashes))
        yield pa.record_batch(
            {
                **_take_keys(rows, text_idx[group_starts]),
                "passage": pa.array(
                    passage_hashes[group_starts].view(np.int64),
                    mask=is_verified[group_starts],
                ),
                "spans": to_list_array(spans, np.append(group_starts, len(text_idx))),
            }
        )


def _compare_with_sources(
    shingles: np.ndarray, candidates: list[dict], rule: PassageMatchConfig
) -> tuple[np.ndarray, ...]:
    """Return masks of a text's verified duplicate words and passage starts needing an exact check.

    Only an exact match in a source skips that check. A passage removed as a near-duplicate may
    still be the first occurrence of its exact wording, which later documents can repeat.
    """
    is_duplicate, needs_exact_check, is_exact_match = np.zeros(
        (3, len(shingles) + rule.shingle_words - 1), bool
    )
    range_key = itemgetter("start", "end", *_SOURCE)
    for (start, end, source, _), blocks in groupby(candidates, range_key):
        if source is None:
            needs_exact_check[start:end] = True
            continue
        shingles_by_block = {block["block"]: block["shingles"] for block in blocks}
        source_shingles = np.frombuffer(b"".join(shingles_by_block.values()), np.uint32)
        aligned = align_shingles(shingles[start:end], source_shingles)
        is_exact_match[start + find_exact_passages(*aligned, rule)] = True
        for first, last in find_matching_passages(*aligned, rule):
            is_duplicate[start + first : start + last + rule.shingle_words] = True
    return is_duplicate, needs_exact_check & ~is_exact_match


def _build_marks(
    hashes: np.ndarray, candidates: list[dict], rule: PassageMatchConfig
) -> tuple[np.ndarray, ...]:
    """Return a text's word ranges: verified duplicates, then exact-match candidates with hashes."""
    is_duplicate, needs_exact_check = _compare_with_sources(
        _hash_shingles_32(hashes, rule), candidates, rule
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    candidate_starts = np.flatnonzero(
        needs_exact_check[: max(0, len(hashes) - rule.min_words + 1)]
    )
    passage_hashes = (
        rolling_hashes(hashes, rule.min_words)[candidate_starts]
        if len(candidate_starts)
        else hashes[:0]
    )
    return (
        np.append(starts, candidate_starts),
        np.append(ends, candidate_starts + rule.min_words),
        np.append(np.zeros(len(starts), np.uint64), passage_hashes),
        np.arange(len(starts) + len(candidate_starts)) < len(starts),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    flat_spans = spans.flatten()
    offsets = sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    starts = flat_spans.field("start").to_numpy()
    ends = flat_spans.field("end").to_numpy()
    strings = decode_strings(texts)
    results = [{"chars": 0, "spans": []}] * len(texts)
    for row_idx in np.flatnonzero(np.diff(offsets)):
        text, span_slice = strings[row_idx], slice(*offsets[row_idx : row_idx + 2])
        merged_starts, merged_ends = (
            bounds.tolist()
            for bounds in merge_intervals(starts[span_slice], ends[span_slice])
        )
        retained_segments = (
            text[a:b].lstrip()
            for a, b in zip(merged_ends, [*merged_starts[1:], len(text)])
        )
        results[row_idx] = {
            "text": text[: merged_starts[0]] + "".join(retained_segments),
            "chars": sum(merged_ends) - sum(merged_starts),
            "spans": list(zip(merged_starts, merged_ends)),
        }
    return pa.array(results, _CUT)
