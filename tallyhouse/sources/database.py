"""JDBC connection settings and transaction handling for a relational database."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.folders import Folder
from tallyhouse.runtime.scratch import ScratchSpace
from tallyhouse.runtime.session import is_single_machine

URL_CONFIG_KEY = "spark.tallyhouse.database.url"

# Derby has no TEXT type; this is its maximum VARCHAR length.
DERBY_TEXT_LIMIT = 32_672

# SQLSTATE codes that common databases return when a table or its schema does not exist.
NO_SUCH_TABLE_STATES = {
    "42704",
    "42P01",
    "42S02",
    "42S03",
    "42S04",
    "42X05",
    "42Y07",
    "S0002",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The URL and properties may hold credentials and are never printed.

    ``text_limit`` is the maximum string length the database can compare; if unset, ``TEXT`` is used.
    ``connections`` is the maximum number of tasks that may read or write concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_limit: int | None = None
    connections: int = 8

    @classmethod
    def embedded(cls, folder: Folder) -> Database:
        """Set up an in-process Derby database. Requires local mode and a local file system."""
        scheme, path = folder.qualified().path.split(":", 1)
        if scheme != "file" or not is_single_machine(folder.spark):
            raise RuntimeError(
                "executors cannot reach an embedded database; give a JDBC URL"
            )
        folder.create()
        folder.spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{path}/derby.log"
        )
        return cls(f"jdbc:derby:{path}/data;create=true", text_limit=DERBY_TEXT_LIMIT)

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database at ``spark.tallyhouse.database.url``, or a new embedded one if unset."""
        url = spark.conf.get(URL_CONFIG_KEY, None)
        if not url:
            return cls.embedded(ScratchSpace(spark, "database").folder)
        return cls(
            url, text_limit=DERBY_TEXT_LIMIT if url.startswith("jdbc:derby:") else None
        )

    @property
    def text_type(self) -> str:
        return f"VARCHAR({self.text_limit})" if self.text_limit else "TEXT"

    def query(
        self, spark: SparkSession, sql: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a query's result over JDBC, with one partition per entry in ``predicates``."""
        properties = {"fetchsize": "10000", **self.properties}
        return spark.read.jdbc(
            self.url, f"({sql}) AS q", predicates=predicates, properties=properties
        )

    def columns_of(self, spark: SparkSession, table: str) -> list[str] | None:
        """Return the table's column names, or ``None`` if the table does not exist."""
        schema_query = f"SELECT * FROM {table} WHERE 1 = 0"
        with self._connect(spark) as connection:
            try:
                result_set = connection.createStatement().executeQuery(schema_query)
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in NO_SUCH_TABLE_STATES:
                    return None
                raise
            metadata = result_set.getMetaData()
            return [
                metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
            ]

    def transact(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements atomically in a single transaction."""
        with self._connect(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator:
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        try:
            connection = java.sql.DriverManager.getConnection(self.url, properties)
        except Py4JJavaError as error:
            # Suppress the original error: its message includes the URL, which may hold credentials.
            sql_state = error.java_exception.getSQLState()
            raise ConnectionError(
                f"cannot reach the database (SQL state {sql_state})"
            ) from None
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()
