"""Tests for the schema repository, schema inference and drift detection. The malformed lines are synthetic test data."""

import pytest
import yaml
from pyspark.sql.types import StructType

from siltbed import Folder
from siltbed.errors import SchemaMismatchError
from siltbed.sources import exports, schemas
from siltbed.sources.feeds import Feed
from siltbed.sources.schemas import (
    SchemaRepository,
    infer_csv_field_types,
    infer_json_field_types,
    build_string_schema,
)
from siltbed.sources.timeslice import PathPattern
from tests.support import to_multiset, create_df, create_landing_folder


def test_saved_schema_round_trips_and_is_not_overwritten(spark, tmp_path):
    repository = SchemaRepository(Folder.at(spark, str(tmp_path)))
    schema = StructType.fromDDL("`Order No` BIGINT NOT NULL, price DECIMAL(19, 4)")
    assert repository.get("shop.orders") is None
    assert repository.save("shop.orders", schema)
    assert not repository.save("shop.orders", build_string_schema(["other"]))
    assert repository.get("shop.orders") == schema
    assert "_corrupt_record" in (tmp_path / "shop/orders.yaml").read_text()


def test_declared_schema_accepts_native_spark_format(spark, tmp_path):
    schema = StructType.fromDDL("id INT NOT NULL, at TIMESTAMP")
    create_landing_folder(
        tmp_path, {"shop/orders.yaml": yaml.safe_dump(schema.jsonValue())}
    )
    assert SchemaRepository(declared=tmp_path).get("shop.orders") == schema


def test_csv_inference_selects_narrowest_common_type(spark, tmp_path):
    text = 'a,b,c,d,e,f\n1,1,TRUE,1,,1\n"-2",2.5,false,true,,99999999999999999999\ncut,short\n'
    feed = Feed("feed", PathPattern("%Y.csv"), build_string_schema("abcdef"))
    fields = (
        infer_csv_field_types(feed, create_landing_folder(tmp_path, {"2022.csv": text}))
        .orderBy("field_no")
        .collect()
    )
    assert [row.inferred_type for row in fields] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "double",
    ]


def test_json_inference_detects_types_and_marks_null_or_missing_fields_nullable(spark):
    lines = [
        (1, '{"n": 1, "x": 1, "mixed": 1, "b": true, "void": null}'),
        (1, '{"x": 2.0, "n": 2, "mixed": true, "N": [1]}'),
        (1, "not json"),
        (2, '{"n": 1e3}'),
        (2, "{}"),
    ]
    assert set(
        to_multiset(
            infer_json_field_types(
                create_df("feed INT, raw_line STRING", lines), ["feed"]
            )
        )
    ) == {
        (1, "n", "bigint", False),
        (1, "x", "double", False),
        (1, "mixed", "string", False),
        (1, "b", "boolean", True),
        (1, "void", "string", True),
        (1, "N", "string", True),
        (2, "n", "double", True),
    }


def test_json_inference_uses_bigint_only_for_integer_literals(spark):
    digits = "1234567890123456789"
    key = f"a:{'9' * 20},"
    literals = {
        "a": f"{digits}.0",
        "b": "7" * 40,
        "c": f"-{digits}1",
        "d": f"0.{digits}",
        "e": f"{digits}e1",
        key: "1",
    }
    line = (
        "{"
        + ", ".join(f'"{name}": {number}' for name, number in literals.items())
        + "}"
    )
    fields = infer_json_field_types(
        create_df("feed INT, raw_line STRING", [(1, line)]), ["feed"]
    ).collect()
    assert {row.field_name for row in fields if row.inferred_type == "bigint"} == {
        "b",
        "c",
        key,
    }
    assert {row.field_name for row in fields if row.inferred_type == "double"} == {
        "a",
        "d",
        "e",
    }


def test_bulk_saved_schemas_load_individually_and_are_not_overwritten(
    spark, tmp_path, monkeypatch
):
    repository = SchemaRepository(Folder.at(spark, str(tmp_path)))
    first_batch = [("shop.a", '{"y": 1, "x y": 1.5}'), ("shop.a", '{"y": 2}')]
    for lines in (first_batch, [("shop.a", '{"z": 1}'), ("shop.b", '{"z": ""}')]):
        repository.save_all(
            infer_json_field_types(
                create_df("dataset STRING, raw_line STRING", lines), ["dataset"]
            )
        )
    assert repository.get("shop.a") == StructType.fromDDL(
        "`x y` DOUBLE, y BIGINT NOT NULL"
    )
    assert repository.get("shop.b").names == ["z"] and repository.get("shop.c") is None
    monkeypatch.setattr(schemas, "MAX_FIELDS", 1)
    with pytest.raises(SchemaMismatchError, match="declare a schema"):
        repository.get("shop.a")


def test_schema_drift_counts_each_kind_of_mismatch(spark, tmp_path):
    path = "landing/exports/2022-01-01/erp_{}_00000000-0000-0000-0000-000000000000_20210101_20220101.jsonl"
    records = '{"Id": 1, "At": "2022-01-01T00:00:00"}\n{"Id": null, "At": "noon", "New": null}\n{"id": 1}\n{}\ncut{'
    landing = create_landing_folder(
        tmp_path,
        {path.format("vendor"): records, path.format("undeclared"): '{"Id": "x"}'},
    )
    declared_schemas = {
        "vendor": StructType.fromDDL("Id BIGINT NOT NULL, At TIMESTAMP_NTZ")
    }
    assert set(
        to_multiset(
            exports.detect_schema_drift(landing, declared_schemas).drop("file_path")
        )
    ) == {
        ("vendor", "Id", "null_required", 1),
        ("vendor", "Id", "absent", 2),
        ("vendor", "At", "wrong_type", 1),
        ("vendor", "At", "absent", 2),
        ("vendor", "New", "undeclared", 1),
        ("vendor", "id", "undeclared", 1),
    }
