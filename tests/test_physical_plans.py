"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from tallyhouse.jobs.fact_tables import FactTables
from tallyhouse.periods import Days, Hours
from tallyhouse.plans import events, lines, marts, sensors
from tallyhouse.queries import all_queries
from tallyhouse.sources.dataset import Dataset
from tests.building import at, day
from tests.comparing import get_executed_plan

ANALYTICS_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if ".analytics." in query.__module__
}


@pytest.fixture
def data(spark, awkward_dir, configure) -> Dataset:
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return Dataset(spark, awkward_dir)


def test_hourly_load_pushes_down_filters_and_prunes_long_text_columns(data):
    plan = get_executed_plan(
        events.get_events_in_hours(data.slim_documents, Hours.single(at("15:00")))
    )
    assert "In(type, [PullRequestEvent,PushEvent])" in plan
    assert "GreaterThanOrEqual(created_at,2015-01-01T15:00:00Z)" in plan
    assert "LessThan(created_at,2015-01-01T16:00:00Z)" in plan
    assert not re.search("message|author|body", plan)
    assert plan.count("RLIKE") == 1


def test_single_day_mart_prunes_partitions_and_columns(data, warehouse):
    warehouse.initial_rows.update(data.facts.table_rows())
    facts = FactTables(warehouse).read()
    plan = get_executed_plan(marts.user_activity(facts.on_days(Days.single(day(1)))))
    assert re.findall(r"event_date=([\d-]+)", plan) == ["2015-01-01"] * 2
    assert "ReadSchema: struct<created_at:timestamp_ntz,actor:string>" in plan
    assert plan.count("Exchange") == 1


def test_repository_mart_preaggregates_by_actor_to_reduce_skew(data):
    plan = get_executed_plan(marts.repository_stats(data.facts))
    final_shuffle_keys, first_shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", plan
    )
    assert first_shuffle_keys.count("#") > final_shuffle_keys.count("#") == 2


def test_temperature_band_filter_is_pushed_down(data):
    plan = get_executed_plan(
        sensors.clean_readings(data.readings, sensors.TemperatureBand(10, 40))
    )
    assert (
        "EqualTo(out_in,In), GreaterThanOrEqual(temp,10), LessThanOrEqual(temp,40)"
        in plan
    )
    assert "Exchange" not in plan
    assert plan.count("regexp_replace") == 1


def test_each_json_line_is_parsed_once(data):
    assert (
        get_executed_plan(lines.parse_line_events(data.lines)).count("from_json") == 1
    )


@pytest.mark.parametrize("name", ANALYTICS_QUERIES)
def test_analytics_query_runs_in_jvm_and_uses_only_equi_joins(spark, awkward_dir, name):
    plan = (
        ANALYTICS_QUERIES[name](spark, awkward_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop|collect_", plan)
