"""Helpers for building small hand-written test inputs."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from os import utime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.plans.facts import Facts
from tallyhouse.sources import Source
from tallyhouse.sources.dataset import TABLE_SCHEMAS


def day(number: int) -> date:
    """Return the date for a 1-based day of the year 2015."""
    return date(2015, 1, 1) + timedelta(number - 1)


def at(time_of_day: str, day_number: int = 1) -> datetime:
    return datetime.fromisoformat(f"{day(day_number)}T{time_of_day}")


def document(seq, event_type, event_time, actor="ann", repo="o/a", **overrides) -> dict:
    return {
        "seq": seq,
        "event_id": seq,
        "type": event_type,
        "created_at": (
            f"{event_time.isoformat()}Z"
            if isinstance(event_time, datetime)
            else event_time
        ),
        "actor": {"login": actor},
        "repo": {"name": repo},
        "payload": {},
        **overrides,
    }


def push(
    seq, event_time, actor="ann", repo="o/a", ref="refs/heads/main", commits=1
) -> dict:
    commit_list = (
        None if commits is None else [{"sha": str(index)} for index in range(commits)]
    )
    return document(
        seq,
        "PushEvent",
        event_time,
        actor,
        repo,
        payload={"ref": ref, "commits": commit_list},
    )


def pull_request(
    seq, event_time, actor="ann", repo="o/a", action="opened", number=1
) -> dict:
    payload = {"action": action, "number": number}
    return document(seq, "PullRequestEvent", event_time, actor, repo, payload=payload)


def to_arrow_table(rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from dictionaries, or from tuples in column order."""
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(folder: Path, **tables) -> str:
    """Write a Parquet dataset to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


class Builder:
    """Builds DataFrames and sources from in-memory rows."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.numbers = count()

    def frame(self, rows, schema: StructType | str) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self.source(rows, schema).read(self.spark, schema)

    def facts(self, pushes=(), pull_requests=()) -> Facts:
        return Facts(
            self.frame(pushes, schemas.PUSH),
            self.frame(pull_requests, schemas.PULL_REQUEST),
        )

    def source(self, rows, schema: StructType = schemas.DOCUMENT) -> Source:
        """Create a source folder with one file. When streamed, each file is one micro-batch."""
        folder = self.folder / f"source-{next(self.numbers)}"
        folder.mkdir()
        source = Source(str(folder), options={"maxFilesPerTrigger": "1"})
        self.deliver(source, rows, schema)
        return source

    def deliver(
        self, source: Source, rows, schema: StructType = schemas.DOCUMENT
    ) -> Path:
        """Add a file to ``source`` with a later modification time than all previous files."""
        file_index = next(self.numbers)
        path = Path(source.path, f"{file_index}.parquet")
        pq.write_table(to_arrow_table(rows, schema), path)
        utime(path, (1_500_000_000 + file_index,) * 2)
        return path


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers."""


@contextmanager
def stopped_at(
    owner, method: str, call: int = 1, error: type[BaseException] = RuntimeError
):
    """Inject ``error`` just after the ``call``-th call to a method and expect the block to fail."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_then_raise(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call:
            raise error("stopped by the test")
        return result

    with patch.object(owner, method, call_then_raise):
        with pytest.raises(BaseException, match="stopped by the test"):
            yield


def list_data_files(folder: Path) -> set[Path]:
    """Recursively list the Parquet files in a folder. Every write produces new file names."""
    return set(folder.rglob("*.parquet"))
