"""Warehouse table definitions."""

from tallyhouse import schemas
from tallyhouse.schemas import (
    BIGINT,
    BINARY,
    BOOLEAN,
    DATE,
    INT,
    STRING,
    TIME,
    build_struct,
)
from tallyhouse.warehouse.tables import (
    BatchTable,
    DailyTable,
    DatedBatchTable,
    Table,
    TableSpec,
)

FACT_KEY = ("created_at", "actor", "repo")

# Fact tables. seq is the source document's ID, or null if unknown.

PUSH_EVENTS = TableSpec(
    DailyTable,
    "facts",
    "push_events",
    build_struct(schemas.PUSH, seq=BIGINT, event_date=DATE),
    key=FACT_KEY,
    version=("seq",),
)

PULL_REQUEST_EVENTS = TableSpec(
    DailyTable,
    "facts",
    "pull_request_events",
    build_struct(schemas.PULL_REQUEST, seq=BIGINT, event_date=DATE),
    key=FACT_KEY,
    version=("seq",),
)

# Marts.

USER_ACTIVITY = TableSpec(
    DailyTable, "marts", "user_activity", schemas.USER_DAY, key=("event_date", "actor")
)

REPOSITORY_STATS = TableSpec(
    DailyTable,
    "marts",
    "repository_stats",
    schemas.REPOSITORY_DAY,
    key=("event_date", "repo"),
)

CONTRIBUTOR_SKETCHES = TableSpec(
    DailyTable,
    "marts",
    "contributor_sketches",
    build_struct(event_date=DATE, repo=STRING, contributors=BINARY),
    key=("event_date", "repo"),
)

# event_date is the partition date assigned when a pull request is first seen. It never changes.
PULL_REQUEST_STATE = TableSpec(
    DailyTable,
    "marts",
    "pull_request_state",
    build_struct(
        repo=STRING,
        pr_number=INT,
        state=STRING,
        changed_at=TIME,
        changed_by=STRING,
        opened_at=TIME,
        seq=BIGINT,
        event_date=DATE,
    ),
    key=("repo", "pr_number"),
)

HOURLY_EVENT_INCREMENTS = TableSpec(
    BatchTable,
    "marts",
    "hourly_event_increments",
    build_struct(hour_start=TIME, event_type=STRING, event_count=BIGINT, batch=STRING),
)

BUSY_REPOSITORY_ALERTS = TableSpec(
    BatchTable,
    "marts",
    "busy_repository_alerts",
    build_struct(
        repo=STRING,
        window_start=TIME,
        pushes=BIGINT,
        commits=BIGINT,
        last_push=TIME,
        batch=STRING,
    ),
)

PUSHES_BEFORE_OPENING = TableSpec(
    BatchTable,
    "marts",
    "pushes_before_opening",
    build_struct(
        actor=STRING,
        repo=STRING,
        opened_at=TIME,
        pushed_at=TIME,
        pr_number=INT,
        ref=STRING,
        commit_count=INT,
        batch=STRING,
    ),
)

# Sensors.

CLEAN_READINGS = TableSpec(
    Table,
    "sensors",
    "clean_readings",
    build_struct(noted_date_dt=DATE, noted_date=STRING, temp=INT),
)

EXTREME_DAYS = TableSpec(
    Table, "sensors", "extreme_days", build_struct(noted_date_dt=DATE, day_type=STRING)
)

# Raw landing tables.

RAW_DOCUMENTS = TableSpec(
    BatchTable,
    "raw",
    "documents",
    build_struct(file_name=STRING, event_type=STRING, document=STRING, batch=STRING),
)

MATCHABLE_ACTIVITY = TableSpec(
    DatedBatchTable,
    "raw",
    "matchable_activity",
    build_struct(
        schemas.PUSH, pr_number=INT, is_push=BOOLEAN, event_date=DATE, batch=STRING
    ),
)

# Quarantine tables: rejected records, stored in full with the rejection reason.

REJECTED_DOCUMENTS = TableSpec(
    BatchTable,
    "quarantine",
    "documents",
    build_struct(schemas.DOCUMENT, reason=STRING, batch=STRING),
)

REJECTED_LINES = TableSpec(
    BatchTable,
    "quarantine",
    "lines",
    build_struct(file_name=STRING, line=STRING, reason=STRING, batch=STRING),
)

UNDATED_READINGS = TableSpec(Table, "quarantine", "readings", schemas.READING)

# Control tables: job audit logs and load state.

LOAD_LOG = TableSpec(
    BatchTable, "control", "load_log", build_struct(schemas.HOUR_OUTCOME, batch=STRING)
)

HOUR_LEDGER = TableSpec(
    Table,
    "control",
    "hour_ledger",
    build_struct(
        schemas.HOUR_OUTCOME,
        inserted=BIGINT,
        updated=BIGINT,
        attempt=INT,
        committed=BOOLEAN,
    ),
)

DAYS_TO_REFRESH = TableSpec(
    Table, "control", "days_to_refresh", build_struct(event_date=DATE)
)

LANDED_FILES = TableSpec(
    BatchTable,
    "control",
    "landed_files",
    build_struct(file_name=STRING, category=STRING, line_count=BIGINT, batch=STRING),
)
