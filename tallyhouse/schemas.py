"""Explicit schemas for the inputs, fact tables and marts. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()
VARIANT = VariantType()


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, appending ``fields`` as nullable."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


DOCUMENT = build_struct(
    seq=BIGINT,
    received_at=TIME,
    event_id=BIGINT,
    type=STRING,
    created_at=STRING,
    actor=build_struct(login=STRING),
    repo=build_struct(name=STRING),
    payload=build_struct(
        ref=STRING,
        commits=ArrayType(build_struct(sha=STRING, author=STRING, message=STRING)),
        action=STRING,
        number=INT,
        body=STRING,
    ),
)

# Computing an array's size reads every declared field of its elements, so jobs that only count
# commits use this pruned schema to avoid reading the large text fields.
SLIM_DOCUMENT = build_struct(
    seq=BIGINT,
    received_at=TIME,
    event_id=BIGINT,
    type=STRING,
    created_at=STRING,
    actor=build_struct(login=STRING),
    repo=build_struct(name=STRING),
    payload=build_struct(
        ref=STRING,
        commits=ArrayType(build_struct(sha=STRING)),
        action=STRING,
        number=INT,
    ),
)

# Schema for parsing a raw JSON line. Leaf fields are variants so that their types can be validated.
JSON_DOCUMENT = build_struct(
    type=VARIANT,
    created_at=VARIANT,
    actor=build_struct(login=VARIANT),
    repo=build_struct(name=VARIANT),
    payload=build_struct(ref=VARIANT, commits=VARIANT, action=VARIANT, number=VARIANT),
)

JSON_OBJECT = MapType(STRING, VARIANT)

EVENT_LINE = build_struct(line_id=BIGINT, file_name=STRING, line=STRING)

PUSH = build_struct(
    created_at=TIME, actor=STRING, repo=STRING, ref=STRING, commit_count=INT
)

PULL_REQUEST = build_struct(
    created_at=TIME, actor=STRING, repo=STRING, pr_number=INT, action=STRING
)

HOUR_OUTCOME = build_struct(
    event_type=STRING, hour_start=TIME, documents=BIGINT, broken=BIGINT, status=STRING
)

USER_DAY = build_struct(
    event_date=DATE,
    actor=STRING,
    push_count=INT,
    pr_count=INT,
    total_commits=INT,
    last_activity=TIME,
)

REPOSITORY_DAY = build_struct(
    event_date=DATE,
    repo=STRING,
    total_pushes=INT,
    total_commits=INT,
    last_push=TIME,
    unique_contributors=INT,
    total_pr_opened=INT,
    last_pr_opened_number=INT,
    last_pr_opened_at=TIME,
    total_pr_closed=INT,
    last_pr_closed_number=INT,
    last_pr_closed_at=TIME,
)

MEASUREMENT = build_struct(
    reading_id=BIGINT, room_id=BIGINT, noted_date=STRING, temp=INT
)

READING = build_struct(MEASUREMENT, out_in=STRING)

REPORTED_EVENT = build_struct(
    event_id=BIGINT, created_at=TIME, actor=STRING, repo=STRING, event_type=STRING
)

ACCOUNT_REVIEW = build_struct(
    review_id=BIGINT, actor=STRING, reviewed_on=DATE, automated=BOOLEAN
)
