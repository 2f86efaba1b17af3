"""End-to-end CLI tests, from argument parsing to output tables."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyhouse import cli, schemas
from tallyhouse.jobs import export
from tallyhouse.runtime.scratch import get_shared_folder
from tallyhouse.warehouse import layout
from tests.building import at, list_data_files, day, push, stopped_at
from tests.comparing import assert_rows


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: cli.main(
        [*map(str, args), "--warehouse", warehouse.root.path], spark
    )


def test_all_load_commands_write_to_same_warehouse(run, build, warehouse, tmp_path):
    push_source = build.source([(at("01:00"), "ann", "o/a", "", 1)], schemas.PUSH)
    empty_pr_source = build.source([], schemas.PULL_REQUEST)
    assert (
        run(
            "adopt",
            "--pushes",
            push_source.path,
            "--pull-requests",
            empty_pr_source.path,
        )
        == 0
    )

    hourly_source = build.source(
        [push(1, at("02:00")), push(2, at("03:00"), actor=None)]
    )
    assert (
        run("load", "--source", hourly_source.path, "--end", "2015-01-01T04")
        == cli.EXIT_PARTIAL_FAILURE
    )

    (tmp_path / "dump.json").write_text(json.dumps(push(3, at("04:00"))))
    assert run("load-files", "--folder", tmp_path / "dump.json") == 0

    stream_source = build.source([push(4, at("05:00"))])
    assert (
        run(
            "stream",
            "--source",
            stream_source.path,
            "--progress",
            tmp_path / "progress",
        )
        == 0
    )

    assert len(list_data_files(tmp_path / "warehouse" / "facts")) == 4
    assert run("compact", "--first", "2015-01-01") == 0
    assert len(list_data_files(tmp_path / "warehouse" / "facts")) == 1

    assert run("publish", "--first", "2015-01-01") == 0
    assert (
        run("absorb-late", "--source", build.source([push(5, at("06:00", 2))]).path)
        == 0
    )
    expected = [
        (day(1), "ann", 4, None, 4, at("05:00")),
        (day(2), "ann", 1, None, 1, at("06:00", 2)),
    ]
    assert_rows(warehouse.read(layout.USER_ACTIVITY), expected)


def test_loads_raw_lines_strictly_and_erases_inactive_accounts(run, build, warehouse):
    events = [
        push(0, at("10:00"), "gone"),
        push(0, at("10:00", 3)),
        push(0, at("11:00", 3)),
    ]
    events += [push(0, at("10:00", 3), commits=0), push(0, at("11:30", 3), ref=None)]
    rows = [
        (line_id, "dump.json", json.dumps(event))
        for line_id, event in enumerate(events)
    ]
    source = build.source(rows, schemas.EVENT_LINE)
    assert run("load-lines", "--source", source.path) == cli.EXIT_PARTIAL_FAILURE
    assert run("erase", "--cutoff", "2015-01-02") == 0
    result_df = warehouse.read(layout.PUSH_EVENTS).select("created_at", "commit_count")
    assert_rows(result_df, [(at("10:00", 3), 0)])


def test_sensor_job_reads_csv_with_custom_placement_column(run, warehouse, tmp_path):
    csv_path = tmp_path / "log.csv"
    csv_path.write_text("id,room,noted_date,temp,out/in\n1,1,01-01-2015 09:30,20,In\n")
    options = [
        "--format",
        "csv",
        "--option",
        "header=true",
        "--placement-column",
        "out/in",
    ]
    assert run("sensors", "--source", csv_path, *options) == 0
    assert_rows(
        warehouse.read(layout.CLEAN_READINGS), [(day(1), "01-01-2015 09:30", 20)]
    )


def test_runs_query_by_name(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    args = ["query", "preview_source", "--data", awkward_dir, "--output", output_path]
    assert cli.main(args, spark) == 0
    assert spark.read.parquet(output_path).count() == 1


def test_export_reruns_if_interrupted_and_skips_if_complete(spark, build, tmp_path):
    source = build.source([push(1, at("10:00"))])
    target = tmp_path / "export"
    args = ["export", "--source", source.path, "--target", str(target)]
    (target / "PushEvent" / "_temporary").mkdir(parents=True)
    scratch_dir = Path(urlparse(get_shared_folder(spark).path).path)
    scratch_paths_before = set(scratch_dir.rglob("*"))
    with stopped_at(export, "_number_files"):
        cli.main(args, spark)
    assert cli.main(args, spark) == 0
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in list_data_files(target)
    }

    build.deliver(source, [push(2, at("11:00"))])
    assert cli.main(args, spark) == 0
    assert {
        file: file.stat().st_mtime_ns for file in list_data_files(target)
    } == original_mtimes
    assert spark.read.parquet(str(target / "PushEvent")).count() == 1
    assert set(scratch_dir.rglob("*")) == scratch_paths_before
