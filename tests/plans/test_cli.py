"""Tests for the CLI. The malformed lines are synthetic test data."""

import json
import re
from pathlib import Path

import pytest

from siltbed.cli import main
from tests.support import to_multiset, create_landing_folder


@pytest.fixture
def command(spark, shop, capsys):
    """Provide a function that runs a CLI command against the test lake and returns its exit code and stdout."""

    def run_command(name, *args):
        requires_dataflow = name in ("run", "stream", "alter", "release")
        project_args = (
            ["orders", "--project", str(shop.root), "--landing", str(shop.root)]
            if requires_dataflow
            else []
        )
        exit_code = main(
            [name, *project_args, "--lake", shop.lake.root.path, *args], spark
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_load_inspect_and_reset(shop, command):
    shop.dataflow()
    shop.deliver(1, "1,40")
    shop.deliver(2, "2,2")
    run_args = ("run", "--run-id", "first", "--timeslice", "2022-01-01", "2022-01-02")
    assert [record["status"] for record in json.loads(command(*run_args)[1])] == [
        "succeeded",
        "succeeded",
    ]
    assert command(*run_args) == (0, "[]\n")
    assert "|42" in command("sql", "SELECT sum(size) FROM raw.orders")[1]
    assert command("compact", "raw.orders")[0] == 0
    assert "statistic\trow_count\t2" in command("describe", "raw.orders")[1]
    assert "raw.orders" in command("reset")[1].split()
    assert not shop.lake.reopened().tables()


def test_stream_then_relax_check_and_release_quarantined_rows(shop, command):
    shop.dataflow()
    shop.deliver(1, "1,1", "2,150")
    command("stream")
    assert shop.stored() == to_multiset([(1, 1)])
    (shop.root / "tables/orders.yaml").write_text("checks: {small: size < 200}")
    command("alter")
    command("release")
    assert shop.stored() == to_multiset([(1, 1), (2, 150)])


def test_readme_example_project_runs(shop, command):
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    readme_files = dict(re.findall(r"```\w+\n# (\S+)\n(.*?)```", readme, re.DOTALL))
    supporting_files = {
        "schemas/landing/orders.yaml": "columns: [id INT, price DOUBLE, quantity INT, at TIMESTAMP]",
        "tables/orders.sql": "CREATE TABLE raw.orders (id INT NOT NULL, price DOUBLE, CHECK (price > 0))",
        "tables/orders.yaml": "bucket_by: [id]",
        "landing/202207/orders_20220701.csv": "1,2.5,2,2022-07-01 10:00:00\n2,-1,1,\n",
        "landing/202207/orders_20220702.csv": "1,3,3,2022-07-02 10:00:00\n3,1,1,\n",
    }
    create_landing_folder(shop.root, {**readme_files, **supporting_files})
    assert command("run", "--timeslice", "2022-07-01", "2022-07-02")[0] == 0
    assert shop.stored(columns="id, total, hour(at)") == to_multiset(
        [(1, 9.0, 10), (3, 1.0, None)]
    )


def test_threshold_failure_returns_nonzero_exit_code(shop, command):
    shop.dataflow(on_error_threshold="fail")
    shop.deliver(1, "oops", "oops")
    assert command("run", "--timeslice", "2022-*-*") == (1, "")


def test_builtin_query_prints_results(spark, data_dir, capsys):
    assert main(["query", "quality.violation_report", data_dir], spark) == 0
    assert "amount_upper_bound" in capsys.readouterr().out


def test_refused_day_reloads_with_same_run_id_after_later_day_succeeds(shop, command):
    shop.dataflow(on_error_threshold="refuse", load_types=["append"])
    shop.deliver(1, "1;1", "1;2")
    shop.deliver(2, "2,2")
    run_args = (
        "run",
        "--run-id",
        "backfill",
        "--timeslice",
        "2022-01-01",
        "2022-01-02",
    )
    assert [record["status"] for record in json.loads(command(*run_args)[1])] == [
        "refused",
        "succeeded",
    ]
    assert command(*run_args, "--save-mode", "overwrite")[0] == 1
    (record,) = json.loads(
        command(*run_args, "--source-option", "landing.orders", "separator", ";")[1]
    )
    assert (record["timeslice"], record["status"]) == ("2022-01-01", "succeeded")
    assert shop.stored() == to_multiset([(1, 1), (1, 2), (2, 2)])


@pytest.mark.parametrize(
    "load",
    [("stream",), ("run", "--run-id", "same", "--timeslice", "2022-*-*")],
    ids=str,
)
def test_rerun_after_reset_rebuilds_table(shop, command, load):
    shop.dataflow()
    shop.deliver(1, "1,1")
    command(*load)
    (old_file,) = shop.lake.reopened().table("raw.orders").read().inputFiles()
    command("reset")
    command(*load)
    assert shop.stored() == to_multiset([(1, 1)])
    unused_folders = [
        Path(folder.removeprefix("file:")) for folder in command("unused")[1].split()
    ]
    (new_file,) = shop.lake.reopened().table("raw.orders").read().inputFiles()
    for file, is_unused in ((old_file, True), (new_file, False)):
        assert (
            any(
                Path(file.removeprefix("file://")).is_relative_to(folder)
                for folder in unused_folders
            )
            == is_unused
        )
