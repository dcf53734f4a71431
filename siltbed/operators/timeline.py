"""Ordered per-key window functions that stay parallel on skewed data.

`PARTITION BY id ORDER BY time` sorts all rows of an id in one task. A timeline divides hot keys into evenly
sized time ranges (splits) and evaluates the window per key and split. The state each split needs from
preceding splits (row count, last row, minimum) comes from a summary with one row per split.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import (
    any_of,
    column_list,
    quote_identifier,
    quote_identifiers,
)
from siltbed.operators.dedupe import first_per_key
from siltbed.operators.quantiles import collect_split_points, with_range_number
from siltbed.operators.skew import MAX_SPLITS, HotKeys, broadcast_join_summary

SPLIT_COLUMN = "_piece"
SAMPLES_PER_SPLIT = 20
MIN_SAMPLES = 2_000

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Timeline:
    """Rows ordered per key by `time`, then by the tiebreaker columns `ties`. Construct with `Timeline.of`."""

    rows: DataFrame
    hot: HotKeys
    time: str
    ties: tuple[str, ...]
    newest_first: bool
    pieces: int = 0
    has_crowded_moment: bool = False
    tasks: int | None = None

    @staticmethod
    def of(
        rows: DataFrame,
        keys: Sequence[str],
        time: str,
        ties: Sequence[str] = (),
        newest_first: bool = True,
        hot: HotKeys | None = None,
        tasks: int | None = None,
    ) -> Timeline:
        """Build a timeline, detecting hot keys unless `hot` is given and computing their split points.

        With `tasks`, `without_copies` partitions the other keys as `repartition(tasks, *keys)` would and gives
        each split its own partition, so that a bucketed write can follow without another shuffle.
        """
        hot = HotKeys.find(rows, keys) if hot is None else hot
        if not hot:
            return Timeline(rows, hot, time, tuple(ties), newest_first, tasks=tasks)
        range_key = f"if({hot.is_hot}, struct({hot.key_hash} AS key, {quote_identifier(time)} AS time), NULL)"
        keyed_df = rows.selectExpr("*", f"{range_key} AS _moment")
        num_splits = max(
            2, min(tasks or math.ceil(hot.row_count / hot.piece_rows), MAX_SPLITS)
        )
        hot_df = keyed_df.filter(hot.is_hot)
        sample_size = max(MIN_SAMPLES, num_splits * SAMPLES_PER_SPLIT)
        split_points = collect_split_points(
            hot_df, {"_moment": hot.row_count}, num_splits, sample_size
        )["_moment"]
        split_df = with_range_number(
            keyed_df, "_moment", split_points, SPLIT_COLUMN
        ).drop("_moment")
        has_hot_timestamp = any(
            lower == upper for lower, upper in pairwise(split_points)
        )
        return Timeline(
            split_df,
            hot,
            time,
            tuple(ties),
            newest_first,
            num_splits,
            has_hot_timestamp,
            tasks,
        )

    def reduced(self, agg_func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Return a timeline over `agg_func(rows)`, an aggregation that must group by all of its input columns.

        The aggregation shares its shuffle with `scan`, unless one timestamp has too many rows for a single split.
        """
        return replace(
            self,
            rows=agg_func(
                self.rows if self.has_crowded_moment else self._spread(self.rows)
            ),
        )

    def without_copies(self, order_by: Sequence[str]) -> Timeline:
        """Deduplicate on key, time and tiebreakers, keeping the first row by the sort expressions `order_by`.

        Duplicates are adjacent in timeline order, so this shares its shuffle and sort with `scan`. They are
        only removed in a separate step first if one timestamp has too many rows for a single split.
        """
        if self.has_crowded_moment:
            deduped_df = first_per_key(
                self.rows, [*quote_identifiers(self.hot.keys), *self._moment], order_by
            )
            return replace(self, rows=self._spread(deduped_df))
        sort_key = self._moment_struct
        is_duplicate = (
            f"lag({sort_key}) OVER ({self._window(*order_by)}) <=> {sort_key} AS _copy"
        )
        return replace(
            self,
            rows=self._spread(self.rows)
            .selectExpr("*", is_duplicate)
            .filter("NOT _copy")
            .drop("_copy"),
        )

    def scan(
        self,
        rank: str | None = None,
        tied: str | None = None,
        previous: Mapping[str, str] | None = None,
        least_before: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return the rows with the requested window columns added.

        `rank` names the column for a row's rank within its key, and `tied` the column that flags shared ranks.
        `previous` maps output column names to expressions evaluated on the previous row (lag), and
        `least_before` to expressions whose minimum is taken over all preceding rows.
        """
        previous, least_before = previous or {}, least_before or {}
        window = self._window()
        local_exprs = [f"rank() OVER ({window}) AS {rank}"] if rank else []
        local_exprs += [
            f"lag({expr}) OVER ({window}) AS {name}" for name, expr in previous.items()
        ]
        local_exprs += [
            f"min({expr}) OVER ({window} {_PRECEDING_ROWS_FRAME}) AS {name}"
            for name, expr in least_before.items()
        ]
        if tied:
            sort_key = self._moment_struct
            tie_conditions = [
                f"{func}({sort_key}) OVER ({window}) <=> {sort_key}"
                for func in ("lag", "lead")
            ]
            local_exprs.append(f"{any_of(tie_conditions)} AS {tied}")
        if not self.hot:
            return self.rows.selectExpr("*", *local_exprs)

        windowed_df = self.rows.selectExpr(
            "*", *local_exprs, f"row_number() OVER ({window}) = 1 AS _opens_piece"
        )
        global_exprs = (
            [f"CAST({rank} + coalesce(_carried._rows, 0) AS INT) AS {rank}"]
            if rank
            else []
        )
        global_exprs += [
            f"if(_opens_piece, _carried.{name}, {name}) AS {name}" for name in previous
        ]
        global_exprs += [
            f"least(_carried.{name}, {name}) AS {name}" for name in least_before
        ]
        global_exprs += [tied] if tied else []
        input_columns = quote_identifiers(
            name for name in self.rows.columns if name != SPLIT_COLUMN
        )
        summary_df = self._carried_into_pieces(previous, least_before)
        return broadcast_join_summary(
            windowed_df, summary_df, self._partition
        ).selectExpr(*input_columns, *global_exprs)

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Repartition to co-locate the rows of each key, or of each split of a hot key."""
        if not self.tasks:
            return rows.repartition(*quote_identifiers(self._partition))
        if not self.hot:
            return rows.repartition(self.tasks, *quote_identifiers(self.hot.keys))
        partition_id = f"if({self.hot.is_hot}, {self.tasks} + {SPLIT_COLUMN}, pmod(hash({column_list(self.hot.keys)}), {self.tasks}))"
        return rows.withColumn(SPLIT_COLUMN, F.expr(partition_id)).repartitionById(
            self.tasks + self.pieces, SPLIT_COLUMN
        )

    def _carried_into_pieces(
        self, previous: Mapping[str, str], least_before: Mapping[str, str]
    ) -> DataFrame:
        """Return one row per hot key split, with a `_carried` struct summarizing the key's preceding splits."""
        last_row_func = "min_by" if self.newest_first else "max_by"
        agg_exprs = ["count(*) AS _rows"]
        agg_exprs += [
            f"{last_row_func}({expr}, {self._moment_struct}) AS {name}"
            for name, expr in previous.items()
        ]
        agg_exprs += [f"min({expr}) AS {name}" for name, expr in least_before.items()]
        split_stats_df = (
            self.rows.filter(self.hot.is_hot)
            .groupBy(*quote_identifiers(self._partition))
            .agg(*map(F.expr, agg_exprs))
        )

        window = f"PARTITION BY {column_list(self.hot.keys)} ORDER BY {SPLIT_COLUMN} {self._direction}"
        state_exprs = [f"sum(_rows) OVER ({window} {_PRECEDING_ROWS_FRAME}) AS _rows"]
        state_exprs += [f"lag({name}) OVER ({window}) AS {name}" for name in previous]
        state_exprs += [
            f"min({name}) OVER ({window} {_PRECEDING_ROWS_FRAME}) AS {name}"
            for name in least_before
        ]
        return split_stats_df.selectExpr(
            *quote_identifiers(self._partition),
            f"struct({', '.join(state_exprs)}) AS _carried",
        )

    @property
    def _partition(self) -> list[str]:
        return [*self.hot.keys, SPLIT_COLUMN] if self.hot else list(self.hot.keys)

    @property
    def _direction(self) -> str:
        return "DESC" if self.newest_first else "ASC"

    @property
    def _moment(self) -> list[str]:
        return [quote_identifier(self.time), *quote_identifiers(self.ties)]

    @property
    def _moment_struct(self) -> str:
        return f"struct({', '.join(self._moment)})"

    def _window(self, *then_by: str) -> str:
        sort_exprs = [f"{column} {self._direction}" for column in self._moment]
        return f"PARTITION BY {column_list(self._partition)} ORDER BY {', '.join([*sort_exprs, *then_by])}"
