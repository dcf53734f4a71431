"""Recovery of rejected rows: reprocess parse exceptions and revalidate quarantined rows."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from siltbed.functions.expressions import literal, quote_identifiers
from siltbed.functions.parsing import CORRUPT, LINE
from siltbed.operators.constraints import (
    VIOLATED_RULES,
    filter_valid_rows,
    filter_invalid_rows,
)
from siltbed.plans.quarantine import RUN_ID, RUN_TIMESLICE, get_or_create_quarantine
from siltbed.plans.runs import Run
from siltbed.plans.targets import Target
from siltbed.runtime import Workspace
from siltbed.sources.feeds import Feed, filter_malformed, filter_well_formed
from siltbed.sources.timeslice import ALL_DATES
from siltbed.tables import Lake, Mark, Snapshot, StagedWrite, Table
from siltbed.tables.snapshot import PINNED

# Save modes in which late-arriving rows cannot overwrite newer ones.
_ORDER_INDEPENDENT_MODES = ("append", "type4_merge", "type4_append")


def reprocess(
    exceptions_table: Table, corrected_feed: Feed, recovered_table: Table
) -> None:
    """Reparse a feed's exceptions with corrected settings and move the rows that now parse to `recovered_table`."""
    move = _ExactlyOnceMove.begin(
        exceptions_table, f"reprocess:{exceptions_table.name}:{corrected_feed.name}"
    )
    if not move.examined.folders:
        return
    exceptions_df = move.examined.read()
    feed_predicate = f"feed = {literal(corrected_feed.name)}"
    with Workspace(exceptions_df.sparkSession) as workspace:
        lines_df = (
            exceptions_df.filter(feed_predicate)
            .withColumnRenamed(CORRUPT, "_line")
            .selectExpr("*", f"_line AS {LINE}")
        )
        parsed_df = workspace.keep(corrected_feed.parse(lines_df))
        recovered_df = filter_well_formed(parsed_df).selectExpr(
            *quote_identifiers(corrected_feed.schema.names),
            f"_line AS {CORRUPT}",
            "_filename",
            "_timeslice",
        )
        recovered_table.append(recovered_df, merge_schema=True, mark=move.mark)
        move.finish(
            filter_malformed(parsed_df)
            .select(*exceptions_df.columns)
            .unionByName(exceptions_df.filter(f"NOT {feed_predicate}"))
        )


def release(lake: Lake, target: Target) -> None:
    """Load the quarantined rows that satisfy the target's current constraints, after `Table.alter` changed them."""
    if target.mode not in _ORDER_INDEPENDENT_MODES:
        raise ValueError(
            f"rows cannot be released out of turn in the save mode {target.mode}"
        )
    table = lake.table(target.name)
    move = _ExactlyOnceMove.begin(
        get_or_create_quarantine(lake, target.name), f"release:{target.name}"
    )
    if not move.examined.folders:
        return
    quarantined_df = move.examined.read().drop(VIOLATED_RULES)
    rules = target.rules(table.snapshot().definition)
    run = Run(ALL_DATES, run_id=move.mark.writer, sequence=move.mark.sequence)
    target.load(
        lake, filter_valid_rows(quarantined_df, rules).drop(RUN_ID, RUN_TIMESLICE), run
    )
    move.finish(filter_invalid_rows(quarantined_df, rules))


@dataclass(frozen=True)
class _ExactlyOnceMove:
    """Moves rows out of `source` exactly once by writing them to the destination under `mark`, then deleting them.

    The folders being processed stay pinned in the source's metadata until the move finishes. If a move is
    interrupted between its two writes, a retry by the same writer resumes it with the same rows and mark.
    """

    source: Table
    examined: Snapshot
    mark: Mark

    @staticmethod
    def begin(source: Table, writer: str) -> _ExactlyOnceMove:
        snapshot = source.snapshot()
        new_move = {
            "writer": writer,
            "sequence": snapshot.version,
            "folders": snapshot.folders,
        }
        move = snapshot.notes.get(PINNED, new_move)
        if move["writer"] != writer:
            raise ValueError(
                f"{move['writer']} stopped halfway through {source.name}; run it again first"
            )
        if move is new_move and snapshot.folders:
            StagedWrite(source, notes={PINNED: move}).publish()
        return _ExactlyOnceMove(
            source,
            source.snapshot().with_folders(move["folders"]),
            Mark(writer, move["sequence"]),
        )

    def finish(self, remaining_df: DataFrame) -> None:
        """Replace the pinned rows with `remaining_df`. Rows added since the move began are unaffected."""
        replace(
            self.source.stage(remaining_df, self.examined), notes={PINNED: None}
        ).publish()
