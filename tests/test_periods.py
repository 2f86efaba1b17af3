from datetime import UTC, date

import pytest

from tallyhouse.periods import ALL_DAYS, Days, Hours
from tests.building import at, day


@pytest.mark.parametrize(
    "start, end",
    [
        (at("00:30"), None),
        (at("00:00"), at("01:00:01")),
        (at("01:00"), at("01:00")),
        (at("00:00").replace(tzinfo=UTC), None),
    ],
)
def test_hour_range_rejects_invalid_bounds(start, end):
    with pytest.raises(ValueError):
        Hours(start, end)


def test_hour_range_ending_at_midnight_excludes_next_day():
    assert Hours(at("23:00"), at("00:00", 3)).days == Days(day(1), day(2))


def test_day_range_rejects_datetimes_and_reversed_bounds():
    with pytest.raises(TypeError):
        Days(at("12:00"))
    with pytest.raises(ValueError):
        Days(day(2), day(1))


def test_day_range_membership():
    def get_included_days(day_range: Days) -> list[int]:
        return [number for number in range(1, 5) if day(number) in day_range]

    assert get_included_days(ALL_DAYS) == [1, 2, 3, 4]
    assert get_included_days(Days(day(2), day(3))) == [2, 3]
    assert get_included_days(Days(last=day(2))) == [1, 2]
    assert get_included_days(Days.listed({day(1), day(4)})) == [1, 4]
    assert get_included_days(Days.listed(set())) == []


def test_adjacent_days_are_clamped_to_min_and_max_date():
    result = Days.listed({date.min, day(2), date.max}).with_neighbours().only
    assert result == {
        date.min,
        date(1, 1, 2),
        day(1),
        day(2),
        day(3),
        date(9999, 12, 30),
        date.max,
    }
