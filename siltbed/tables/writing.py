"""Write data files to a new folder using a table's layout, without publishing them."""

from __future__ import annotations

import math
import re
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.errors import ConstraintViolationError
from siltbed.functions.expressions import date_key, quote_identifier, quote_identifiers
from siltbed.functions.literals import create_literal_df
from siltbed.operators.constraints import VIOLATION_MESSAGE, enforce_constraints
from siltbed.operators.skew import SPREAD, with_salt
from siltbed.operators.zorder import repartition_by_zorder
from siltbed.runtime import writer_without_success_marker
from siltbed.storage import ManagedFolder
from siltbed.tables.definition import (
    BUCKET,
    OPTIMIZE_WRITE,
    UNTIL,
    ZORDER_FILE_ROWS,
    ZORDER_MIN_FILES,
    TableDefinition,
)
from siltbed.tables.snapshot import BATCH_COLUMN, Snapshot

TARGET_FILE_BYTES = 128 * 1024 * 1024
DEFAULT_ZORDER_MIN_FILES = 8
DEFAULT_ZORDER_FILE_ROWS = 1_000_000

PART_COLUMN = "_part"


def write_rows(
    df: DataFrame,
    definition: TableDefinition,
    folder: ManagedFolder,
    row_count: int | None = None,
    arranged: bool = False,
    part: str | None = None,
    zorder_files: int | None = None,
    until: str | None = None,
) -> None:
    """Write `df` to `folder`, enforcing the table's constraints. The folder is removed if the write fails.

    Set `arranged` if each task already holds rows for only a few partitions. With a `part` expression, a single
    job writes one `_part=<value>` subfolder per value. `zorder_files` overrides the file count derived from the
    table properties, and the `until` expression overrides the hidden `month_of` partition value.
    """
    extra_exprs = [f"{part} AS {PART_COLUMN}"] if part else []
    if definition.month_of:
        extra_exprs.append(
            f"{date_key(until or f'last_day({quote_identifier(definition.month_of)})')} AS {UNTIL}"
        )
    extra_exprs += [f"{definition.bucket} AS {BUCKET}"] if definition.bucket_by else []
    partition_columns = (
        [PART_COLUMN, *definition.folder_columns] if part else definition.folder_columns
    )
    df = enforce_constraints(definition.conform(df, *extra_exprs), definition.rules)
    try:
        if definition.zorder_by:
            row_count = df.count() if row_count is None else row_count
            num_files = zorder_files or _zorder_file_count(definition, row_count)
            df = repartition_by_zorder(
                df, definition.zorder_by, num_files, row_count, within=partition_columns
            )
        elif not arranged and definition.is_on(
            OPTIMIZE_WRITE, default=bool(partition_columns)
        ):
            # Unlike repartition, rebalance lets adaptive query execution (AQE) split oversized partitions.
            df = df.hint("rebalance", *quote_identifiers(partition_columns))
        writer_without_success_marker(df).partitionBy(*partition_columns).parquet(
            folder.path
        )
    except (PySparkException, Py4JJavaError) as error:
        folder.remove()
        if violation := re.search(f"{VIOLATION_MESSAGE}([^;\n]+);", str(error)):
            raise ConstraintViolationError(
                f"{VIOLATION_MESSAGE}{violation[1]}"
            ) from error
        raise


def plan_compaction(snapshot: Snapshot, target_file_bytes: int) -> dict[str, int]:
    """Return the target file count for each partition that needs compaction.

    A partition qualifies if its files average under a quarter of `target_file_bytes`, or any exceeds twice the target.
    """
    file_stats_df = (
        snapshot.files()
        .groupBy(F.expr(f"{_partition_from_path('path')} AS partition"))
        .agg(
            *map(
                F.expr,
                ["count(*) AS files", "sum(length) AS bytes", "max(length) AS largest"],
            )
        )
        .filter(
            f"files > ceil(4 * bytes / {target_file_bytes}) OR largest > {2 * target_file_bytes}"
        )
    )
    return {
        row.partition: math.ceil(row.bytes / target_file_bytes)
        for row in file_stats_df.collect()
    }


def write_compacted(
    snapshot: Snapshot, file_counts: dict[str, int], batch: ManagedFolder
) -> None:
    """Rewrite each partition to its target in `file_counts`, using a single job with one task per output file."""
    definition = snapshot.definition
    num_files = sum(file_counts.values())
    if definition.zorder_by:
        write_rows(snapshot.read(), definition, batch, zorder_files=num_files)
        return
    task_ranges = (
        {"_partition": partition, "_first": first_task, "_files": count}
        for (partition, count), first_task in zip(
            file_counts.items(), accumulate(file_counts.values(), initial=0)
        )
    )
    partition_expr = _partition_from_path(
        "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    )
    hidden_columns = [
        name
        for name in definition.folder_columns
        if name not in definition.partitioned_by
    ]
    compacted_df = (
        with_salt(
            snapshot.read(*hidden_columns, f"{partition_expr} AS _partition"),
            split_copies=False,
        )
        .join(
            F.broadcast(
                create_literal_df(
                    batch.spark,
                    task_ranges,
                    "_partition STRING, _first INT, _files INT",
                )
            ),
            "_partition",
        )
        .repartitionById(
            num_files, F.expr(f"CAST(_first + pmod({SPREAD}, _files) AS INT)")
        )
        .select(*quote_identifiers([*definition.schema.names, *hidden_columns]))
    )
    writer_without_success_marker(compacted_df).partitionBy(
        *definition.folder_columns
    ).parquet(batch.path)


def _partition_from_path(path_expr: str) -> str:
    return f"regexp_extract(substring_index({path_expr}, '/{BATCH_COLUMN}=', -1), '^[^/]+/?(.*)/[^/]+$', 1)"


def _zorder_file_count(definition: TableDefinition, row_count: int) -> int:
    rows_per_file = int(definition.setting(ZORDER_FILE_ROWS, DEFAULT_ZORDER_FILE_ROWS))
    min_files = int(definition.setting(ZORDER_MIN_FILES, DEFAULT_ZORDER_MIN_FILES))
    return max(min_files, math.ceil(row_count / rows_per_file))
