"""Generate a small edge-case dataset dominated by ties, nulls and boundary values.

All data is synthetic, including the deliberately malformed lines and dates. Values are sampled
from short lists, so keys collide often and the first name in each list is a hot key.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.building import write_tables

ACTORS = ["ann"] * 4 + [
    "Ann",
    "ann ",
    "",
    "\u00e9va",
    "e\u0301va",
    "o/a",
    "\uff5e",
    "\U0001f600",
]
REPOS = ["o/a"] * 4 + ["o/A", "o/a ", "o", "o/b/c", "/x", "", "p/код"]
REFS = [None, "", "main", "Main", "refs/tags/v1"]
REFS += ["refs/heads/a/refs/heads/b", "refs/refs/heads/heads/"]
ACTIONS = (
    ["opened"] * 3
    + ["closed"] * 2
    + ["reopened", "labeled", "Closed", "opened ", "", None]
)
PR_NUMBERS = [1, 1, 2, 3, 0, -1, 2**31 - 1, None]
EVENT_TYPES = (
    ["PushEvent"] * 5
    + ["PullRequestEvent"] * 4
    + ["pushevent", "PushEvent ", "Fork", None]
)

# Daylight saving time in New York skips from 02:00 to 03:00 on 8 March 2015.
DAYS = [
    date(2014, 12, 31),
    *(date(2015, *day) for day in [(1, 1), (2, 20), (2, 28), (3, 8)]),
]
EVENT_TIMES_OF_DAY = [
    "00:00",
    "01:30",
    "02:00",
    "02:30",
    "03:00:01",
    "15:00",
    "16:00",
    "23:59:59",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2015-02-30T00:00:00Z",
    "2015-02-28T24:00:00Z",
    "2015-02-28T15:00:60Z",
    "2015-02-28T15:00:00",
    "2015-02-28T15:00:00Z\n",
    "2015-02-28T15:00:00.5Z",
    "2015-2-28T15:00:00Z",
    "0000-01-01T00:00:00Z",
]

MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "plain text",
    "null",
    "12",
    '"text"',
    "[]",
    '[{"type": "PushEvent"}]',
    '{"type": "PushEvent"',
    '{"type": "PushEvent"} and more',
    '{"type": "PushEvent"}{"type": "PushEvent"}',
    '{"type": "PushEvent"}, {"type": "PushEvent"}',
    '{"type": "PushEvent"}]',
    "{'type': 'PushEvent'}",
]
EDGE_CASE_LINES = [
    "{}",
    ' {\r"\\u0074ype" : "Push\\u0045vent"}\t',
    '{"Type": "PushEvent", "": {"": 1}, "a.b": 1, "a": {"b": 2, "c": {"d": 1}}}',
    '{"type": 7, "tiny": 0.001, "huge": 1e30, "long": 123456789012345678901234567890}',
]
FILE_NAMES = ["2015-04-01-00.json"] * 3 + ["007", "", "a b+c%20/d=é.json", "_hidden"]
WRONG_TYPE_VALUES = [None, 7, 1.5, 2**31, True, "7", [], [None, 1], {}]

INVALID_DATES = [None, "", "31-02-2018 10:00", "2018-03-04", "04/03/2018"]
INVALID_DATES += [" 4-3-2018", "1-1-0000", "4-3-18"]
TIMES_OF_DAY = ["", " 00:00", " 02:30", " 23:59:30", " 24:00", " 9:30", "9", "\nmore"]
TEMPERATURES = [*range(18, 24)] * 6 + [None, None, -40, 85, 2**31 - 1, -(2**31)]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    choice = rng.choice

    def make_timestamp() -> datetime:
        return datetime.fromisoformat(f"{choice(DAYS)}T{choice(EVENT_TIMES_OF_DAY)}")

    def maybe_inject(edge_case, default):
        return edge_case if rng.random() < 0.02 else default

    def make_event() -> dict:
        commits = [
            maybe_inject(
                None,
                {
                    "sha": choice(["a", "b", "c", "", None]),
                    "author": choice(ACTORS + [None]),
                },
            )
            for _ in range(choice([0, 1, 1, 2, 5]))
        ]
        payload = {"ref": choice(REFS), "commits": choice([commits] * 5 + [None])}
        payload |= {"action": choice(ACTIONS), "number": choice(PR_NUMBERS)}
        return {
            "event_id": choice([1, 2, 3, None]),
            "type": choice(EVENT_TYPES),
            "created_at": choice(
                [f"{make_timestamp().isoformat()}Z"] * 9 + [choice(INVALID_TIMESTAMPS)]
            ),
            "actor": maybe_inject(
                choice([None, {"login": None}]), {"login": choice(ACTORS)}
            ),
            "repo": maybe_inject(
                choice([None, {"name": None}]), {"name": choice(REPOS)}
            ),
            "payload": maybe_inject(None, payload),
        }

    def make_precise_timestamp() -> datetime:
        return make_timestamp() + timedelta(microseconds=choice([0, 0, 0, 1, 500_000]))

    def make_json_line() -> str:
        event = make_event()
        for struct in filter(None, (event["payload"], event["actor"], event)):
            if rng.random() < 0.2:
                struct[choice(sorted(struct))] = choice(WRONG_TYPE_VALUES)
            if rng.random() < 0.15:
                del struct[choice(sorted(struct))]
        return json.dumps(
            event, ensure_ascii=choice([True, False]), sort_keys=choice([True, False])
        )

    def make_fact_rows(first_values: list, second_values: list) -> list[tuple]:
        keys = dict.fromkeys(
            (make_precise_timestamp(), choice(ACTORS), choice(REPOS))
            for _ in range(400)
        )
        return [(*key, choice(first_values), choice(second_values)) for key in keys]

    def make_mart_rows(names: list[str], type_codes: str) -> list[tuple]:
        """Generate mart rows. In ``type_codes``, ``n`` is a counter and ``t`` is a timestamp."""
        keys = dict.fromkeys(
            (choice([*DAYS, date(2015, 2, 10)]), choice(names)) for _ in range(60)
        )
        values_by_type = {
            "n": [None, None, 0, 1, 2, 2**31 - 1],
            "t": [None, make_timestamp()],
        }
        return [
            (*key, *(choice(values_by_type[code]) for code in type_codes))
            for key in keys
        ]

    def make_sensor_reading() -> tuple:
        day = choice([date(2017, 12, 22), date(2018, 3, 3)]) + timedelta(
            rng.randrange(14)
        )
        raw_timestamp = choice([f"{day:%d-%m-%Y}", f"{day.day}-{day.month}-{day.year}"])
        raw_timestamp += choice(TIMES_OF_DAY)
        is_warm = date(2017, 12, 30) <= day <= date(2018, 1, 2)
        return (
            choice([1, 2, None]),
            choice([1, 1, 1, 1, 2, 2, 2**40, None]),
            choice([raw_timestamp] * 9 + [choice(INVALID_DATES)]),
            25 if is_warm else choice(TEMPERATURES),
            choice(["In"] * 6 + ["Out"] * 3 + ["in", "In ", None]),
        )

    lines = MALFORMED_LINES + EDGE_CASE_LINES + [make_json_line() for _ in range(800)]
    return write_tables(
        folder,
        event_history=[
            {
                "seq": seq,
                "received_at": maybe_inject(None, make_precise_timestamp()),
                **make_event(),
            }
            for seq in rng.sample(range(-100, 5000), 900)
        ],
        event_lines=[
            (line_no, choice(FILE_NAMES), text) for line_no, text in enumerate(lines)
        ],
        stored_pushes=make_fact_rows(REFS, [None, 0, 1, 1, 2, 1000]),
        stored_pull_requests=make_fact_rows(PR_NUMBERS, ACTIONS),
        published_user_days=make_mart_rows(ACTORS, "nnnt"),
        published_repo_days=make_mart_rows(REPOS, "nntnnntnnt"),
        sensor_readings=[make_sensor_reading() for _ in range(700)],
        reported_events=[
            (n, make_timestamp(), choice(ACTORS), choice(REPOS), choice(EVENT_TYPES))
            for n in range(90)
        ],
        account_reviews=[
            (
                n,
                choice([*ACTORS, None]),
                choice([*DAYS, None]),
                choice([True, False, None]),
            )
            for n in range(30)
        ],
    )
