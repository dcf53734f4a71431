"""Load a project: a folder of YAML and SQL files that declares sources, tables and dataflows.

sources.yaml                      sources shared between dataflows, keyed by name
schemas/<database>/<table>.yaml   the schema of a source's files
tables/<template>.yaml or .sql    table definitions, as YAML settings, a CREATE TABLE statement, or both
dataflows/<name>.yaml             sources, transformation and targets of one job
sql/<file>                        queries for SQL sources
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from functools import cached_property
from importlib.resources.abc import Traversable
from pkgutil import resolve_name
from string import Template
from typing import Any

import yaml
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from siltbed.functions.expressions import escape_sql_string
from siltbed.operators.constraints import Rule
from siltbed.operators.thresholds import Thresholds
from siltbed.operators.versions import ChangeLog
from siltbed.plans.dataflow import Dataflow, Transform, unchanged
from siltbed.plans.intake import FileSource, Source, SqlSource
from siltbed.plans.targets import Target
from siltbed.sources.feeds import Feed
from siltbed.sources.landing import Landing
from siltbed.sources.schemas import SchemaRepository, build_string_schema
from siltbed.sources.sql import SqlTemplate
from siltbed.sources.timeslice import PathPattern
from siltbed.tables import Lake, TableDefinition, ddl
from siltbed.tables.lake import split_table_name

_FEED_SETTINGS = ("format", "header", "separator", "timestamp_format")
_TABLE_SETTINGS = ("month_of", "partitioned_by", "properties")


@dataclass(frozen=True)
class Project:
    """Builds library objects from the config files under `root`. Setting names match the objects' field names."""

    root: Traversable

    def dataflow_names(self) -> list[str]:
        files = self.root.joinpath("dataflows").iterdir()
        return sorted(
            file.name.removesuffix(".yaml")
            for file in files
            if file.name.endswith(".yaml")
        )

    def dataflow(
        self,
        name: str,
        lake: Lake,
        landing: Landing | None = None,
        transform: Transform | None = None,
        source_options: Mapping[str, Mapping[str, Any]] | None = None,
    ) -> Dataflow:
        """Build the dataflow `name` for the given lake.

        `transform` overrides the configured `module:function`, and `source_options` overrides per-source settings.
        """
        settings = self._yaml(f"dataflows/{name}.yaml")
        if not settings:
            raise ValueError(
                f"the project has no dataflow {name!r}; choose from {self.dataflow_names()}"
            )
        source_configs = settings.pop("sources")
        overrides = source_options or {}
        if unknown := set(overrides) - set(source_configs):
            raise ValueError(f"{name} has no source {', '.join(sorted(unknown))}")
        sources = [
            self._source(key, {**(source_configs[key] or {}), **overrides.get(key, {})})
            for key in source_configs
        ]
        targets = [
            self._target(lake, table, config)
            for table, config in settings.pop("targets", {}).items()
        ]
        transform_name = settings.pop("transform", None)
        transform = transform or (
            resolve_name(transform_name) if transform_name else unchanged
        )
        return Dataflow(
            name,
            lake,
            sources,
            targets,
            landing,
            transform,
            **_validate_settings(settings, Dataflow, name),
        )

    def source(self, name: str) -> Source:
        """Build the shared source `name`."""
        return self._source(name, None)

    def feed(self, name: str) -> Feed:
        return self.source(name).feed

    def definition(
        self, template: str, lake: Lake, name: str, path: str | None = None
    ) -> TableDefinition:
        """Load a table definition, substituting `${database}`, `${table}` and `${path}` for the table `name`."""
        return self._definition(lake.spark, template, name, path or lake.path_of(name))

    def rules(self, template: str, spark: SparkSession) -> list[Rule]:
        """Return a table definition's constraints, for validating rows without writing them."""
        return self._definition(spark, template, f"unstored.{template}", template).rules

    def _definition(
        self, spark: SparkSession, template: str, name: str, path: str
    ) -> TableDefinition:
        """Parse a table template. If it has both SQL and YAML files, the YAML settings extend the DDL."""
        database, table = split_table_name(name)
        variables = {"database": database, "table": table, "path": path}
        specs = []
        if statement := self._text(f"tables/{template}.sql"):
            specs.append(
                ddl.parse_create_table(
                    spark,
                    _substitute_variables(
                        statement, {**variables, "path": escape_sql_string(path)}
                    ),
                )
            )
        if settings := self._yaml(f"tables/{template}.yaml"):
            specs.append(_substitute_variables(settings, variables))
        if not specs:
            raise ValueError(f"the project has no table definition {template!r}")
        if mismatched_names := {spec.pop("name", name) for spec in specs} - {name}:
            raise ValueError(
                f"the template {template} defines {mismatched_names.pop()}, not {name}"
            )
        base, *extensions = map(TableDefinition.from_dict, specs)
        return base.completed_by(*extensions) if extensions else base

    @cached_property
    def _shared_sources(self) -> Mapping[str, Mapping[str, Any]]:
        return self._yaml("sources.yaml")

    def _source(self, name: str, overrides: Mapping[str, Any] | None) -> Source:
        """Build a source. Dataflow-level settings override those of the shared source with the same name."""
        settings = {**self._shared_sources.get(name, {}), **(overrides or {})}
        settings["thresholds"] = Thresholds(**settings.get("thresholds", {}))
        if "sql" in settings:
            return SqlSource(
                name,
                SqlTemplate(settings.pop("sql")),
                **_validate_settings(settings, SqlSource, name),
            )
        if "sql_file" in settings:
            template = SqlTemplate.from_file(
                self.root.joinpath("sql", settings.pop("sql_file"))
            )
            return SqlSource(
                name, template, **_validate_settings(settings, SqlSource, name)
            )
        if "path" not in settings:
            raise ValueError(f"the source {name} needs a path, sql or sql_file")

        schema_name = settings.pop("schema", name)
        if settings.get("infer_schema"):
            schema = build_string_schema(
                settings.pop("header")
                if isinstance(settings.get("header"), list)
                else ()
            )
        elif (
            schema := SchemaRepository(declared=self.root.joinpath("schemas")).get(
                schema_name
            )
        ) is None:
            raise ValueError(
                f"the project has no schema {schema_name}; declare it or set infer_schema"
            )
        reader_options = {
            key: settings.pop(key) for key in _FEED_SETTINGS if key in settings
        }
        feed = Feed(
            split_table_name(name)[1],
            PathPattern(settings.pop("path")),
            schema,
            **reader_options,
        )
        return FileSource(name, feed, **_validate_settings(settings, FileSource, name))

    def _target(
        self, lake: Lake, name: str, config: Mapping[str, Any] | None
    ) -> Target:
        """Build a target, extending its `definition` with any `columns`, `path`, partitioning and `properties`."""
        settings = _lists_to_tuples(config or {})
        path = settings.pop("path", None)
        template = settings.pop("definition", None)
        definition = (
            self.definition(template, lake, name, path)
            if template
            else TableDefinition()
        )
        if extra_cols := settings.pop("columns", ()):
            columns = [
                *(definition.schema or ()),
                *StructType.fromDDL(", ".join(extra_cols)),
            ]
            definition = replace(definition, schema=StructType(columns))
        table_options = {
            key: settings.pop(key) for key in _TABLE_SETTINGS if key in settings
        }
        extension = TableDefinition.from_dict({"location": path, **table_options})
        if "change_log" in settings:
            settings["change_log"] = ChangeLog(
                **_validate_settings(
                    _lists_to_tuples(settings["change_log"]), ChangeLog, name
                )
            )
        return Target(
            name,
            definition.completed_by(extension),
            **_validate_settings(settings, Target, name),
        )

    def _text(self, relative_path: str) -> str:
        """Read a project file, returning an empty string if it does not exist."""
        file = self.root.joinpath(relative_path)
        return file.read_text(encoding="utf-8") if file.is_file() else ""

    def _yaml(self, relative_path: str) -> dict[str, Any]:
        return yaml.safe_load(self._text(relative_path)) or {}


def _validate_settings(
    settings: dict[str, Any], dataclass_type: type, name: str
) -> dict[str, Any]:
    """Return `settings` after checking that every key is a field of `dataclass_type`."""
    if unknown := set(settings) - {field.name for field in fields(dataclass_type)}:
        raise ValueError(f"{name} has no setting {', '.join(sorted(unknown))}")
    return settings


def _lists_to_tuples(settings: Mapping[str, Any]) -> dict[str, Any]:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in settings.items()
    }


def _substitute_variables(config: Any, variables: Mapping[str, str]) -> Any:
    if isinstance(config, dict):
        return {
            key: _substitute_variables(value, variables)
            for key, value in config.items()
        }
    return (
        Template(config).safe_substitute(variables)
        if isinstance(config, str)
        else config
    )
