"""Upserts into a partitioned Parquet table that rewrite only the affected partitions.

The new data is derived from the existing data, so it is fully staged before the table is
overwritten. A failure at any point loses no data: the next run finishes the copy first, and until
then readers use the staged rows instead of the partially copied ones.
"""

import json
import uuid
import zlib
from collections.abc import Callable, Sequence
from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import DataFrame

from tickloom.session import cached
from tickloom.sources import files
from tickloom.sources.table import ParquetTable

# Takes the existing rows of some partitions and the changes; returns those partitions' new rows.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


def merge(
    table: ParquetTable,
    changes: DataFrame,
    combine: Combine,
    load_id: str | None = None,
    partitions: Sequence[str] | None = None,
) -> None:
    """Overwrite the partitions affected by ``changes`` with ``combine(existing rows, changes)``.

    Args:
        load_id: Idempotency key that ensures the changes are applied exactly once. May be omitted
            if ``combine`` is idempotent.
        partitions: All partitions the merge reads or writes. Defaults to those in ``changes``.
    """
    finish_interrupted_merge(table)
    if load_id is not None and is_applied(table, load_id):
        return

    def rewrite_partitions(names: Sequence[str]) -> None:
        replace_atomically(table, names, combine(table.read(names), changes), load_id)

    if not table.entries():
        if load_id is None:
            table.append(combine(table.read([]), changes))
        else:
            rewrite_partitions([])
    elif partitions is None:
        with cached(changes):
            if (
                affected_partitions := table.partitions_of(changes)
            ) or load_id is not None:
                rewrite_partitions(affected_partitions)
    else:
        rewrite_partitions(partitions)


def replace_atomically(
    table: ParquetTable,
    partitions: Sequence[str],
    df: DataFrame,
    load_id: str | None = None,
) -> None:
    """Atomically replace ``partitions``, and any partitions present in ``df``, with ``df``."""
    finish_interrupted_merge(table)
    _staging_table(table).replace(df)
    manifest = {
        "id": load_id,
        "stamp": uuid.uuid4().hex,
        "partitions": list(partitions),
    }
    files.publish_text(table.spark, _manifest_path(table), json.dumps(manifest))
    finish_interrupted_merge(table)


def read_committed_rows(table: ParquetTable) -> DataFrame:
    """Read the table with all fully staged changes applied, even if their copy is incomplete."""
    if (manifest := _get_pending_load(table)) is None:
        return table.read()
    staging = _staging_table(table)
    unchanged = set(table.partitions()) - {
        *manifest["partitions"],
        *staging.partitions(),
    }
    return table.read(sorted(unchanged)).unionByName(staging.read())


def finish_interrupted_merge(table: ParquetTable) -> None:
    """Copy a fully staged load into the table, if one is pending."""
    if (manifest := _get_pending_load(table)) is None:
        return
    staging = _staging_table(table)
    to_clear = [
        partition
        for partition in manifest["partitions"]
        if not staging.exists(partition)
    ]
    table.replace_partitions(staging.read(), to_clear, clustered=True)
    if manifest["id"] is not None:
        files.touch(table.spark, _marker(table, manifest["id"]))
    files.write_text(table.spark, _copy_marker_path(table), manifest["stamp"])


def is_applied(table: ParquetTable, load_id: str) -> bool:
    """Return whether the load with this ID has been merged into the table."""
    return files.exists(table.spark, _marker(table, load_id))


def _get_pending_load(table: ParquetTable) -> dict | None:
    if not files.exists(table.spark, _manifest_path(table)):
        return None
    manifest = json.loads(files.read_text(table.spark, _manifest_path(table)))
    marker = _copy_marker_path(table)
    stamp = (
        files.read_text(table.spark, marker)
        if files.exists(table.spark, marker)
        else None
    )
    return None if stamp == manifest["stamp"] else manifest


def _staging_table(table: ParquetTable) -> ParquetTable:
    location = f"{table.path}/_staging"
    return replace(table, location=location, name="rows", schema=table.current_schema())


def _manifest_path(table: ParquetTable) -> str:
    """Return the manifest path. It is inside the staging table, so restaging deletes it."""
    return f"{table.path}/_staging/rows/_load.json"


def _copy_marker_path(table: ParquetTable) -> str:
    return f"{table.path}/_staging/copied"


def _marker(table: ParquetTable, load_id: str) -> str:
    """Return the path of the marker file that records a load as applied.

    Only loads with an ID are tracked. Markers are never listed, and are hash-bucketed so that no
    single directory grows too large.
    """
    return f"{table.path}/_applied/{zlib.crc32(load_id.encode()) % 256}/{quote(load_id, safe='')}"
