"""Compare the parsers with Python's standard library on generated, randomly corrupted strings."""

import json
import re
from datetime import date, datetime

from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st

from tallyhouse.functions import times
from tallyhouse.quality.lines import build_field_inventory
from tests.comparing import assert_rows

# Each example runs a Spark job, so use a few examples with many strings each.
few_large_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)

JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


@st.composite
def sometimes_damaged(draw, texts: st.SearchStrategy[str], alphabet: str) -> str:
    text = draw(texts)
    if draw(st.booleans()):
        return text
    start = draw(st.integers(0, len(text)))
    end = start + draw(st.integers(0, 1))
    return text[:start] + draw(st.text(alphabet, max_size=2)) + text[end:]


def text_batches(texts: st.SearchStrategy[str]) -> st.SearchStrategy[list[str]]:
    return st.lists(texts, min_size=100, max_size=200)


def build_or_none(constructor, parts):
    try:
        return constructor(*map(int, parts))
    except ValueError:
        return None


event_times = st.datetimes().map(lambda time: f"{time.isoformat(timespec='seconds')}Z")
noted_dates = st.dates().map(
    lambda day: f"{day.day}-{day.month:02d}-{day.year:04d} 09:30"
)
scalars = st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=3)
values = (
    scalars
    | st.lists(scalars, max_size=2)
    | st.dictionaries(st.sampled_from("xy"), scalars)
)
objects = st.dictionaries(st.sampled_from(["one", "Two", "é.é"]), values).map(
    json.dumps
)


@few_large_examples
@given(texts=text_batches(sometimes_damaged(event_times, "0369:-TZ \n٣")))
def test_event_time_parsing_matches_python(build, texts):
    def parse(text: str) -> datetime | None:
        match = re.fullmatch(
            r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)Z", text, re.ASCII
        )
        return match and build_or_none(datetime, match.groups())

    result = build.frame(zip(texts), "text string").select(
        "text", times.parse_event_time("text")
    )
    assert_rows(result, [(text, parse(text)) for text in texts])


@few_large_examples
@given(texts=text_batches(sometimes_damaged(noted_dates, "0139-/ \n$٣")))
def test_day_first_date_parsing_matches_python(build, texts):
    def parse(text: str) -> date | None:
        match = re.match(r"(\d\d?)-(\d\d?)-(\d{4})", text, re.ASCII)
        return match and build_or_none(date, reversed(match.groups()))

    df = build.frame(zip(texts), "text string")
    result = df.select("text", times.parse_day_first_date("text"))
    assert_rows(result, [(text, parse(text)) for text in texts])


def extract_field_types(line: str) -> set[tuple[str, str]]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return set()
    top_level = list(document.items()) if isinstance(document, dict) else []
    nested = [
        (f"{k}.{name}", x)
        for k, v in top_level
        if isinstance(v, dict)
        for name, x in v.items()
    ]
    return {
        (path, JSON_TYPES.get(type(value), "number"))
        for path, value in top_level + nested
    }


EXTREME_VALUES = [
    "1e999",
    "-0.0",
    "0." + "0" * 37 + "1",
    "9" * 38,
    "9" * 20 + "." + "9" * 19,
]
EXTREME_VALUES += [
    '"\\ud800"',
    '"\\u0000"',
    "[" * 200 + "]" * 200,
    '"' + "x" * 300_000 + '"',
]


@few_large_examples
@given(lines=text_batches(sometimes_damaged(objects, '{}[],:"\\ 0\t')))
@example(
    lines=[f'{{"{index}": {value}}}' for index, value in enumerate(EXTREME_VALUES)]
)
def test_json_field_inventory_matches_python(build, lines):
    seen = [
        (field, line_id)
        for line_id, line in enumerate(lines)
        for field in extract_field_types(line)
    ]
    line_ids = {
        field: [line_id for other, line_id in seen if other == field]
        for field, _ in seen
    }
    result = build_field_inventory(
        build.frame(enumerate(lines), "line_id long, line string")
    )
    assert_rows(
        result, [(None, *field, len(ids), min(ids)) for field, ids in line_ids.items()]
    )
