"""Landing zone sources: a folder of text files, or a table that archives those files line by line.

Both return `file_path` (relative), `file_date` and `raw_line` columns, so every job can read from either.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import column_list, with_pushdown_barrier, literal
from siltbed.functions.literals import create_literal_df
from siltbed.functions.parsing import LINE, strip_bom_and_cr
from siltbed.operators.skew import repartition_if_small
from siltbed.runtime import run_concurrently, writer_without_success_marker
from siltbed.sources.timeslice import ALL_DATES, PathPattern, Timeslice
from siltbed.storage import Folder, escape_glob

POSITION = "_position"

# Portable paths are valid on every file system and cannot escape the root folder. Any other file is stored as
# `_renamed/<digest>`, with a sidecar file holding the original path under which it is listed and read.
_PORTABLE = r"[A-Za-z0-9][\w. -]*(/[A-Za-z0-9][\w. -]*)*"
_PORTABLE_LENGTH = 200
_RENAMED, _TRUE_PATH = "_renamed", "_path"

_BYTE_ORDER_MARK_BYTES = 3
# Sort key that orders part files by part number, then the splits of each part file by byte offset.
_SPLIT_KEY = "struct(length(_metadata.file_name) AS length, _metadata.file_name, _metadata.file_block_start)"


class Landing(Protocol):
    def lines(
        self,
        pattern: PathPattern,
        timeslice: Timeslice = ALL_DATES,
        ordered: bool = False,
    ) -> DataFrame:
        """Read the lines of the matching files, stripping byte-order marks and trailing carriage returns.

        If `ordered` is set, add a `_position` column that increases within each file.
        """


@dataclass(frozen=True)
class LandingFolder:
    """Text files under `root`. A large file may be stored as a folder of part files, named after the file."""

    root: Folder

    def files(
        self, pattern: PathPattern, timeslice: Timeslice = ALL_DATES
    ) -> list[str]:
        """List the relative paths of the files that a load of `timeslice` reads."""
        paths = [*self.root.glob(pattern.glob(timeslice)), *self._true_paths().values()]
        return sorted(path for path in paths if pattern.date_of(path) in timeslice)

    def lines(
        self,
        pattern: PathPattern,
        timeslice: Timeslice = ALL_DATES,
        ordered: bool = False,
    ) -> DataFrame:
        candidate_sizes = self.root.sizes(pattern.glob(timeslice))
        file_sizes = {
            path: size
            for path, size in candidate_sizes.items()
            if pattern.date_of(path) in timeslice
        }
        original_paths = {
            stored_path: path
            for stored_path, path in self._true_paths().items()
            if pattern.date_of(path) in timeslice
        }
        input_paths = [
            escape_glob(f"{self.root.path}/{stored_path}")
            for stored_path in (*file_sizes, *original_paths)
        ]
        lines_df = self._with_places(
            self.root.spark.read.text(input_paths, lineSep="\n"), pattern.depth
        )
        lines_df = _restore_original_paths(
            _add_line_positions(lines_df) if ordered else lines_df.drop("_split"),
            original_paths,
        )

        # Add a blank placeholder line so that empty files appear in per-file counts. It is not counted as a record.
        maybe_empty_paths = [
            *(
                path
                for path, size in file_sizes.items()
                if size <= _BYTE_ORDER_MARK_BYTES
            ),
            *original_paths.values(),
        ]
        if placeholder_rows := [
            {"file_path": path, LINE: ""} for path in maybe_empty_paths
        ]:
            lines_df = lines_df.unionByName(
                create_literal_df(
                    self.root.spark, placeholder_rows, lines_df.schema.toNullable()
                )
            )
        return _select_line_contents(
            lines_df.selectExpr("*", f"{pattern.date_sql('file_path')} AS file_date")
        )

    def stream(
        self, patterns: Collection[PathPattern], max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream lines from files as they arrive. Pass each micro-batch to `batch` to read it."""
        reader = self.root.spark.readStream.option("lineSep", "\n").option(
            "maxFileAge", "36500d"
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        depth_by_glob = {pattern.glob(): pattern.depth for pattern in patterns}
        if not all(
            _is_portable(pattern.glob(Timeslice.today())) for pattern in patterns
        ):
            depth_by_glob[f"{_RENAMED}/*"] = 2
        root = escape_glob(self.root.path)
        streams = (
            self._with_places(reader.text(f"{root}/{glob}"), depth)
            for glob, depth in depth_by_glob.items()
        )
        return reduce(DataFrame.unionByName, streams)

    def batch(self, batch_df: DataFrame) -> LineTable:
        """Wrap one micro-batch of `stream` in a `LineTable`."""
        return LineTable(
            _restore_original_paths(_add_line_positions(batch_df), self._true_paths()),
            order=(POSITION,),
        )

    def _true_paths(self) -> dict[str, str]:
        """Map each renamed file's stored path to its original path."""
        sidecars = self.root.glob(f"{_RENAMED}/*/{_TRUE_PATH}")
        return {
            sidecar.removesuffix(f"/{_TRUE_PATH}"): self.root.read_text(sidecar)
            for sidecar in sidecars
        }

    def _with_places(self, text_df: DataFrame, depth: int) -> DataFrame:
        root_prefix = f"{self.root.url_path}/"
        url_col = "_metadata.file_path"
        relative_path_expr = f"substring({url_col}, instr({url_col}, {literal(root_prefix)}) + {len(root_prefix)}) AS path"
        stored_path_expr = f"substring_index(path, '/', if(startswith(path, '{_RENAMED}/'), 2, {depth})) AS path"
        decoded_path_expr = "if(contains(path, '%'), url_decode(replace(path, '+', '%2B')), path) AS file_path"
        lines_df = text_df.selectExpr(
            relative_path_expr, f"value AS {LINE}", f"{_SPLIT_KEY} AS _split"
        )
        return lines_df.selectExpr(stored_path_expr, LINE, "_split").selectExpr(
            decoded_path_expr, LINE, "_split"
        )


@dataclass(frozen=True)
class LineTable:
    """Landing files stored as `file_path` and `raw_line` rows. The `order` columns define the line order."""

    rows: DataFrame
    order: tuple[str, ...] = ()

    def lines(
        self,
        pattern: PathPattern,
        timeslice: Timeslice = ALL_DATES,
        ordered: bool = False,
    ) -> DataFrame:
        if ordered and not self.order:
            raise ValueError(
                "these lines have no order, so the first of a file cannot be told"
            )
        position_exprs = (
            [f"struct({column_list(self.order)}) AS {POSITION}"] if ordered else []
        )
        return _select_line_contents(
            self.rows.filter(pattern.may_match("file_path", timeslice))
            .selectExpr(
                "file_path",
                with_pushdown_barrier(pattern.date_sql("file_path"), "file_date"),
                LINE,
                *position_exprs,
            )
            .filter(timeslice.condition("file_date"))
        )

    def only(
        self, patterns: Sequence[PathPattern], timeslices: Sequence[Timeslice]
    ) -> LineTable:
        """Prune most files outside `patterns` and `timeslices`, using a predicate that is pushed down to the scan."""
        predicates = {
            pattern.may_match("file_path", timeslice)
            for pattern in patterns
            for timeslice in timeslices
        }
        return LineTable(
            self.rows.filter(" OR ".join(sorted(predicates)) or "false"), self.order
        )

    def unpack(self, root: Folder, in_order: bool = False) -> dict[str, Folder]:
        """Stage the lines as text in a hidden folder under `root`, and return each file's folder by destination path.

        Each task writes its own part file, so no task has to hold an entire file. Lines are sorted within each part;
        `in_order` also sorts across parts at the cost of a shuffle. Every line is written, regardless of its path.
        """
        staging = root.new_child("_unpacked_")
        portable_regex = literal(rf"^{_PORTABLE}\z")
        is_portable = f"length(replace(file_path, '/', '%2F')) <= {_PORTABLE_LENGTH} AND file_path RLIKE {portable_regex}"
        stored_path_expr = f"if({is_portable}, file_path, '{_RENAMED}/' || sha2(file_path, 256)) AS place"
        lines_df = self.rows.selectExpr(stored_path_expr, LINE, *self.order)
        repartitioned_df = (
            lines_df.repartitionByRange("place", *self.order)
            if in_order
            else repartition_if_small(lines_df, "place")
        )
        sorted_df = repartitioned_df.sortWithinPartitions("place", *self.order).select(
            "place", LINE
        )
        writer_without_success_marker(sorted_df).partitionBy("place").text(staging.path)

        staged_files = {
            unquote(name.removeprefix("place=")): staging / name
            for name in staging.glob("place=*")
        }
        if not all(map(_is_portable, staged_files)):
            for row in (
                self.rows.filter(f"NOT ({is_portable})")
                .selectExpr(stored_path_expr, "file_path")
                .distinct()
                .collect()
            ):
                staged_files[row.place].create_text(_TRUE_PATH, row.file_path)
        return staged_files

    def restore(self, root: Folder, in_order: bool = False) -> LandingFolder:
        """Restore all archived files under `root`. See `unpack`."""
        deliver(self.unpack(root, in_order), root)
        return LandingFolder(root)


def deliver(staged_files: dict[str, Folder], root: Folder) -> None:
    """Move staged files to their destinations under `root`, so that readers never see a partial file."""
    for depth in sorted({path.count("/") for path in staged_files}):
        paths_at_depth = [path for path in staged_files if path.count("/") == depth]
        run_concurrently(
            root.spark,
            (
                partial(staged_files[path].move_to, root / path)
                for path in paths_at_depth
            ),
        )


def _is_portable(path: str) -> bool:
    return len(path.replace("/", "%2F")) <= _PORTABLE_LENGTH and bool(
        re.fullmatch(_PORTABLE, path, re.ASCII)
    )


def _add_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add `_position`. Tasks read each split sequentially, so row IDs follow line order within a split."""
    return lines_df.selectExpr(
        "file_path",
        LINE,
        f"struct(_split, monotonically_increasing_id() AS line) AS {POSITION}",
    )


def _restore_original_paths(
    lines_df: DataFrame, original_paths: Mapping[str, str]
) -> DataFrame:
    if not original_paths:
        return lines_df
    lookup_rows = (
        {"file_path": stored_path, "_true": path}
        for stored_path, path in original_paths.items()
    )
    lookup_df = F.broadcast(
        create_literal_df(
            lines_df.sparkSession, lookup_rows, "file_path STRING, _true STRING"
        )
    )
    joined_df = lines_df.join(lookup_df, "file_path", "left")
    return joined_df.withColumn("file_path", F.coalesce("_true", "file_path")).drop(
        "_true"
    )


def _select_line_contents(lines_df: DataFrame) -> DataFrame:
    position_cols = [POSITION] if POSITION in lines_df.columns else []
    return lines_df.selectExpr(
        "file_path", "file_date", f"{strip_bom_and_cr(LINE)} AS {LINE}", *position_cols
    )
