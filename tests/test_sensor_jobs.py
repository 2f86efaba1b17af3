"""Test the sensor job against hand-computed results."""

from datetime import date

from tallyhouse import schemas
from tallyhouse.jobs.sensor_refresh import refresh_sensor_tables
from tallyhouse.plans import sensors
from tallyhouse.warehouse import layout
from tests.comparing import assert_rows

INDOOR_READINGS = [
    ("01-03-2018 09:30", 1),
    ("02-03-2018 09:30", 10),
    ("02-03-2018 18:00", 40),
    ("03-03-2018", 20),
    ("4-3-2018 09:30", 21),
    ("05-03-2018 09:30", 22),
    ("06-03-2018 09:30", 23),
    ("07-03-2018 09:30", 23),
    ("08-03-2018 09:30", 30),
    ("09-03-2018 09:30", 50),
    ("10-03-2018 09:30", None),
    ("01-01-2019 09:30", 25),
]
READINGS = [(1, 1, *reading, "In") for reading in INDOOR_READINGS] + [
    (2, 1, "11-03-2018", 26, "Out")
] * 10

EXTREME_DAYS = [
    *((date(2018, 3, number), "min_temp_day") for number in (2, 3, 4, 5, 6)),
    *((date(2018, 3, number), "max_temp_day") for number in (2, 8, 6, 7, 5)),
    (date(2019, 1, 1), "min_temp_day"),
    (date(2019, 1, 1), "max_temp_day"),
]


def test_temperature_band_calculation_includes_outdoor_readings(build):
    assert sensors.compute_temperature_band(build.frame(READINGS, schemas.READING)) == (
        10,
        40,
    )
    assert sensors.compute_temperature_band(
        build.frame(READINGS[:12], schemas.READING)
    ) == (1, 50)


def test_each_run_overwrites_all_three_tables(build, warehouse):
    null_date_row = (1, 1, None, 20, "In")
    invalid_date_row = (2, 1, "31-02-2018", 20, "In")
    first_run = refresh_sensor_tables(
        build.frame([null_date_row, invalid_date_row], schemas.READING), warehouse
    )
    assert_rows(first_run, [(None, "min_temp_day"), (None, "max_temp_day")])
    assert_rows(warehouse.read(layout.UNDATED_READINGS), [invalid_date_row])

    second_run = refresh_sensor_tables(
        build.frame(READINGS, schemas.READING), warehouse
    )
    assert_rows(second_run, EXTREME_DAYS)
    cleaned = warehouse.read(layout.CLEAN_READINGS).select("noted_date", "temp")
    assert_rows(cleaned, INDOOR_READINGS[1:9] + INDOOR_READINGS[11:])
    assert_rows(warehouse.read(layout.UNDATED_READINGS), [])


def test_supports_fractional_temperatures(build):
    readings = build.frame(READINGS, schemas.READING).selectExpr(
        "noted_date", "temp / 8 AS temp", "out_in"
    )
    cleaned = sensors.clean_readings(
        readings, sensors.compute_temperature_band(readings)
    )
    assert_rows(
        sensors.extreme_days(cleaned).select("noted_date_dt", "day_type"), EXTREME_DAYS
    )
