"""Load a business system's exports into one typed table per entity."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltbed.functions.expressions import (
    column_list,
    literal,
    quote_identifier,
    quote_identifiers,
)
from siltbed.functions.literals import create_literal_df, create_empty_df
from siltbed.functions.parsing import CORRUPT, LINE, NOT_BLANK, parse_json
from siltbed.operators import merge
from siltbed.operators.constraints import violates_any
from siltbed.operators.dedupe import first_per_key
from siltbed.plans.exceptions import to_exception_records
from siltbed.plans.runs import SIDE_TABLE_DEFINITION, Run
from siltbed.runtime import Workspace, run_concurrently
from siltbed.sources.exports import (
    EXPORT_FILES,
    read_entity_lines,
    parse_export_file_names,
)
from siltbed.sources.feeds import filter_well_formed
from siltbed.sources.landing import LandingFolder
from siltbed.tables import Lake, Mark, StagedWrite, Table, TableDefinition

EXCEPTIONS_TABLE = "landing.export_exceptions"
_MAX_NAME_LENGTH = 100


@dataclass(frozen=True)
class ExportLoader:
    """Loads the entities in `schemas` from the export folders dated within a run's timeslice.

    A record is valid if it matches its entity's schema and has every required field. Invalid records go to the
    exceptions table under the entity's name. Field names are preserved; file name and export range columns are added.
    """

    lake: Lake
    landing: LandingFolder
    schemas: Mapping[str, StructType]
    database: str = "raw"

    def table(self, entity: str) -> Table:
        """Get or create an entity's table, hex-escaping invalid characters and shortening long names with a hash."""
        name = re.sub("[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", entity)
        if len(name) > _MAX_NAME_LENGTH:
            name = f"{name[:_MAX_NAME_LENGTH]}_{hashlib.sha256(entity.encode()).hexdigest()[:24]}"
        return self.lake.create(
            f"{self.database}.{name}", TableDefinition(self.schemas[entity])
        )

    def append(self, run: Run, entities: Sequence[str] | None = None) -> None:
        """Append the records for `entities` (default: all). An entity with no records gets an empty table."""
        spark, entities = self.lake.spark, list(entities or self.schemas)
        if not entities:
            return
        with Workspace(spark) as workspace:
            dfs = run_concurrently(
                spark,
                [partial(self._records, entity, run, workspace) for entity in entities],
            )
            entity_dfs = dict(zip(entities, dfs))
            appends = [
                partial(self._stage_loaded, entity, df, run)
                for entity, df in entity_dfs.items()
            ]
            for write in run_concurrently(
                spark, [partial(self._stage_rejected, entity_dfs, run), *appends]
            ):
                write.publish()

    def upsert(
        self, run: Run, entity: str, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Merge each export range into the entity's table, keeping the latest record per key by `order_by`.

        Precedence depends only on record values, so exports can be replayed or loaded out of order.
        """
        table = self.table(entity)
        source_cols, target_cols = (
            ", ".join(f"{alias}.{quote_identifier(name)}" for name in order_by)
            for alias in ("source", "target")
        )
        clauses = merge.upsert(when=f"struct({source_cols}) > struct({target_cols})")
        with Workspace(self.lake.spark) as workspace:
            records_df = self._records(entity, run, workspace)
            self._stage_rejected({entity: records_df}, run).publish()
            valid_df = self._loaded(entity, records_df)
            for start, end in sorted(
                valid_df.select("_range_from", "_range_to").distinct().collect()
            ):
                export_df = valid_df.filter(
                    f"_range_from = {literal(start)} AND _range_to = {literal(end)}"
                )
                latest_df = first_per_key(
                    export_df,
                    quote_identifiers(keys),
                    [f"struct({column_list(order_by)}) DESC"],
                )
                mark = Mark(f"{run.run_id}:{start}:{end}", run.sequence)
                table.merge(
                    latest_df,
                    keys,
                    clauses,
                    merge_schema=True,
                    unique_source=True,
                    mark=mark,
                )

    def totals(self, modified: str) -> DataFrame:
        """Return each entity's `file_count`, `loaded_rows`, `rejected_rows` and latest stored `modified` value."""
        spark = self.lake.spark
        paths = ({"file_path": path} for path in self.landing.files(EXPORT_FILES))
        metric_dfs = [
            parse_export_file_names(
                create_literal_df(spark, paths, "file_path STRING")
            ).selectExpr("entity", "1L AS files")
        ]
        for entity, schema in self.schemas.items():
            max_expr = f"max(try_cast({quote_identifier(modified) if modified in schema.names else 'NULL'} AS TIMESTAMP_NTZ))"
            df = self.table(entity).read()
            metric_dfs.append(
                df.selectExpr(
                    f"{literal(entity)} AS entity",
                    "count(*) AS loaded",
                    f"{max_expr} AS latest",
                )
            )
        if (exceptions_table := self.lake.table(EXCEPTIONS_TABLE)).exists():
            metric_dfs.append(
                exceptions_table.read().selectExpr("feed AS entity", "1L AS rejected")
            )

        empty_df = create_empty_df(
            spark,
            "entity STRING, files BIGINT, loaded BIGINT, rejected BIGINT, latest TIMESTAMP_NTZ",
        )
        agg_exprs = [
            "count(files) AS file_count",
            "sum(loaded) AS loaded_rows",
            "count(rejected) AS rejected_rows",
            "max(latest) AS last_modified",
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            metric_dfs,
            empty_df,
        )
        return (
            combined_df.groupBy("entity")
            .agg(*map(F.expr, agg_exprs))
            .filter("loaded_rows IS NOT NULL")
        )

    def _records(self, entity: str, run: Run, workspace: Workspace) -> DataFrame:
        """Parse an entity's records. `_corrupt_record` holds the raw line of each invalid record."""
        schema = self.schemas[entity]
        lines_df = read_entity_lines(self.landing, entity, run.timeslice).filter(
            NOT_BLANK
        )
        lineage_cols = [
            "file_path",
            "file_date",
            "range_from AS _range_from",
            "range_to AS _range_to",
        ]
        parsed_df = parse_json(
            lines_df.selectExpr(*lineage_cols, LINE, f"{LINE} AS _line"), schema
        )
        is_invalid = (
            f"{CORRUPT} IS NOT NULL OR {violates_any(TableDefinition(schema).rules)}"
        )
        output_cols = quote_identifiers(
            name for name in parsed_df.columns if name not in (CORRUPT, "_line")
        )
        return workspace.keep(
            parsed_df.selectExpr(
                *output_cols, f"if({is_invalid}, _line, NULL) AS {CORRUPT}"
            )
        )

    def _loaded(self, entity: str, records_df: DataFrame) -> DataFrame:
        fields = quote_identifiers(self.schemas[entity].names)
        return filter_well_formed(records_df).selectExpr(
            *fields, "file_path AS _filename", "_range_from", "_range_to"
        )

    def _stage_loaded(
        self, entity: str, records_df: DataFrame, run: Run
    ) -> StagedWrite:
        return self.table(entity).stage(
            self._loaded(entity, records_df), merge_schema=True, mark=run.mark
        )

    def _stage_rejected(
        self, entity_dfs: Mapping[str, DataFrame], run: Run
    ) -> StagedWrite:
        rejected_df = reduce(
            DataFrame.unionByName,
            (
                to_exception_records(df, entity, run)
                for entity, df in entity_dfs.items()
            ),
        )
        mark = Mark(f"{run.run_id}:{','.join(entity_dfs)}", run.sequence)
        return self.lake.create(EXCEPTIONS_TABLE, SIDE_TABLE_DEFINITION).stage(
            rejected_df, mark=mark
        )
