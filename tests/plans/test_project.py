"""Tests for project configuration and SQL sources."""

from datetime import date, datetime

import pytest

from siltbed import Project, Run, Timeslice
from siltbed.customers import PROJECT
from siltbed.plans.intake import SqlSource
from siltbed.sources.sql import SqlTemplate
from siltbed.tables.definition import PartitioningOverridden
from tests.support import to_multiset, create_df, create_landing_folder


def test_yaml_settings_extend_create_table_statement(shop):
    definition = Project(shop.root).definition(
        "orders", shop.lake, "raw.orders", path="/data/it's here"
    )
    assert [rule.name for rule in definition.rules] == ["id_not_null", "small"]
    assert (definition.partitioned_by, definition.location) == (
        ("_timeslice",),
        "/data/it's here",
    )


def test_table_definition_overrides_target_partitioning_with_warning(shop):
    with pytest.warns(PartitioningOverridden):
        (target,) = shop.dataflow(target={"partitioned_by": ["id"]}).targets
    assert target.definition.partitioned_by == ("_timeslice",)


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"target": {"mode": "upsert"}}, "unknown save mode"),
        ({"target": {"mode": "merge"}}, "needs keys"),
        ({"target": {"definition": "other"}}, "no table definition"),
        ({"target": {"key": ["id"]}}, "no setting key"),
        ({"source": {"schema": "landing.other"}}, "no schema"),
        ({"source": {"format": "xml"}}, "format"),
        ({"source": {"lineage": {"file": "_file"}}}, "lineage"),
        ({"on_error_threshold": "ignore"}, "on_error_threshold"),
        ({"load_types": ["reload"]}, "unknown load types"),
    ],
)
def test_invalid_config_raises_before_execution(shop, settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        shop.dataflow(**settings)


@pytest.mark.parametrize("name", PROJECT.dataflow_names())
def test_customer_dataflow_configs_are_valid(lake, tmp_path, name):
    assert PROJECT.dataflow(name, lake, create_landing_folder(tmp_path, {})).sources


@pytest.mark.parametrize("view", ["todays_orders", "reports.todays_orders"])
def test_sql_source_binds_parameters_and_registers_view(spark, lake, tmp_path, view):
    lake.create("raw.orders").append(
        create_df("id INT, day DATE", [(1, date(2022, 1, 1)), (2, date(2022, 1, 2))])
    )
    query = """SELECT id, :load_time AS at, :note AS note
              FROM IDENTIFIER(:database || '.' || :table) WHERE day = :timeslice"""
    (tmp_path / "orders.sql").write_text(query)
    assert SqlTemplate.from_file(tmp_path / "orders.sql") == SqlTemplate(query)

    run = Run(
        Timeslice(2022, 1, 2),
        load_time=datetime(2022, 3, 13, 2, 30),
        parameters={"note": "it's"},
    )
    expected = to_multiset([(2, run.load_time, "it's")])
    assert (
        to_multiset(
            SqlSource("raw.orders", SqlTemplate(query), view=view).select(lake, run)
        )
        == expected
    )
    assert (
        to_multiset(spark.table(lake.catalog_name(view) if "." in view else view))
        == expected
    )
