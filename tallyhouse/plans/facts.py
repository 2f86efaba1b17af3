"""Fact table definitions for push and pull request events."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import day_of
from tallyhouse.operators.keyed import latest_by_key
from tallyhouse.operators.unions import union_padded, union_tagged
from tallyhouse.periods import Days
from tallyhouse.warehouse import layout
from tallyhouse.warehouse.layout import FACT_KEY
from tallyhouse.warehouse.tables import TableSpec


@dataclass(frozen=True)
class FactKind:
    """An event type, its fact table, and that table's non-key columns."""

    event_type: str
    table: TableSpec
    values: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return FACT_KEY + self.values

    def candidates(self, events: DataFrame) -> DataFrame:
        """Project flattened events of this type to the table schema, without deduplicating."""
        return self.table_rows(events.filter(col("event_type") == self.event_type))

    def facts(self, events: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the highest ``seq`` or, if absent, the greatest values."""
        return latest_by_key(self.candidates(events), FACT_KEY, ["seq"]).select(
            *self.columns
        )

    def table_rows(self, df: DataFrame) -> DataFrame:
        seq = col("seq") if "seq" in df.columns else lit(None).cast("long").alias("seq")
        return df.select(*self.columns, seq, day_of("created_at").alias("event_date"))


PUSH = FactKind("PushEvent", layout.PUSH_EVENTS, ("ref", "commit_count"))
PULL_REQUEST = FactKind(
    "PullRequestEvent", layout.PULL_REQUEST_EVENTS, ("pr_number", "action")
)
FACT_KINDS = (PUSH, PULL_REQUEST)
FACT_TYPES = [kind.event_type for kind in FACT_KINDS]

# Actions that open or close a pull request.
OPENED = "opened"
CLOSED = "closed"
REOPENED = "reopened"
STATE_CHANGES = [OPENED, CLOSED, REOPENED]


class Facts(NamedTuple):
    """Both fact tables, in the order of ``FACT_KINDS``."""

    pushes: DataFrame
    pull_requests: DataFrame

    def on_days(self, days: Days) -> Facts:
        """Filter both tables to ``days``, using partition pruning where they are partitioned."""

        def filter_by_date(df: DataFrame) -> DataFrame:
            if "event_date" in df.columns:
                return df.filter(days.cover(col("event_date")))
            return df.filter(days.cover_time(col("created_at")))

        return Facts(*map(filter_by_date, self))

    def matching(self, keys: DataFrame) -> Facts:
        """Semi-join both tables with ``keys`` on all of its columns."""
        return Facts(*(df.join(keys, keys.columns, "left_semi") for df in self))

    def without(self, keys: DataFrame) -> Facts:
        """Anti-join both tables with ``keys``; the complement of :meth:`matching`."""
        return Facts(*(df.join(keys, keys.columns, "left_anti") for df in self))

    def activity(self) -> DataFrame:
        """Union both tables, adding ``is_push`` and ``event_date``. Missing columns are null."""
        combined = union_padded(
            self.pushes.select(*PUSH.columns, lit(True).alias("is_push")),
            self.pull_requests.select(
                *PULL_REQUEST.columns, lit(False).alias("is_push")
            ),
        )
        return combined.withColumn("event_date", day_of("created_at"))

    def tagged(self) -> DataFrame:
        """Union both tables with a leading ``event_type`` column. Missing columns are null."""
        dfs = {kind.event_type: df.select(*kind.columns) for kind, df in self.by_kind()}
        return union_tagged("event_type", dfs)

    def table_rows(self) -> dict[TableSpec, DataFrame]:
        """Map each fact table's spec to its rows, for seeding a warehouse."""
        return {kind.table: kind.table_rows(df) for kind, df in self.by_kind()}

    def by_kind(self) -> list[tuple[FactKind, DataFrame]]:
        return list(zip(FACT_KINDS, self, strict=True))
