"""Test keyed JDBC tables using an embedded, in-process database."""

import json
import traceback

import pytest
from py4j.protocol import Py4JJavaError

from tallyhouse import cli
from tallyhouse.jobs import queries
from tallyhouse.jobs.fact_tables import read_facts
from tallyhouse.plans.facts import PULL_REQUEST, PUSH
from tallyhouse.runtime.folders import Folder
from tallyhouse.sources import Source
from tallyhouse.sources.database import Database
from tallyhouse.sources.source import read_readings
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.layout import FACT_KEY
from tests.building import at, day, pull_request, push
from tests.comparing import assert_rows

ACTORS = ["ann", "Ann", "ann ", "", "\u00e9", "e\u0301"]
STORED_ROWS = [
    (at("02:30:00.000001", 67), actor, "o/a", 1, "opened") for actor in ACTORS
]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> Database:
    return Database.embedded(Folder(spark, str(tmp_path_factory.mktemp("database"))))


def test_facts_round_trip_through_database_to_warehouse(
    spark, build, database, tmp_path
):
    config_path = tmp_path / "connection.json"
    config_path.write_text(
        json.dumps({"url": database.url, "text_limit": database.text_limit})
    )
    source = build.source(
        [push(1, at("02:30", 67)), pull_request(2, at("03:00"), number=None)]
    )
    cli.main(
        ["load-database", "--source", source.path, "--connection", str(config_path)],
        spark,
    )

    jdbc_args = ["--format", "jdbc", "--option", f"url={database.url}"]
    table_args = ["--pushes", "push_events", "--pull-requests", "pull_request_events"]
    cli.main(
        ["adopt", *jdbc_args, *table_args, "--warehouse", str(tmp_path / "warehouse")],
        spark,
    )
    expected = [
        ("PushEvent", at("02:30", 67), "ann", "o/a", "main", 1, None, None),
        ("PullRequestEvent", at("03:00"), "ann", "o/a", None, None, None, "opened"),
    ]
    assert_rows(
        read_facts(Warehouse(spark, str(tmp_path / "warehouse"))).tagged(), expected
    )


def test_readings_table_requires_only_date_temperature_and_placement(
    spark, build, database
):
    source_df = build.frame(
        [("In", 20, "1-1-2018")], "`out/in` string, temp long, noted_date string"
    )
    source_df.write.jdbc(database.url, "temperatures")
    readings_df = read_readings(
        spark, Source("temperatures", "jdbc", {"url": database.url}), "out/in"
    )
    assert_rows(readings_df, [(None, None, "1-1-2018", 20, "In")])


def test_column_lookup_returns_none_for_missing_table_and_raises_other_errors(
    spark, database
):
    assert database.columns_of(spark, "nowhere.nothing") is None
    with pytest.raises(Py4JJavaError, match="Syntax error"):
        database.columns_of(spark, "select")
