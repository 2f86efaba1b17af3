"""Input sources for batch and streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas

# By default a file stream silently skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Source:
    """The path, format and options for a file source or any connector on Spark's classpath.

    For the ``jdbc`` format, ``path`` is a table name. The caller supplies the schema. Options are
    excluded from ``repr`` because they may contain credentials.
    """

    path: str | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        if self.format == "jdbc":
            # JDBC sources reject a user-specified schema, so convert after loading.
            return reader.load(dbtable=self.path, preferTimestampNTZ=True).to(schema)
        return _select_schema_columns(reader.load(self.path, schema=schema), schema)

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.format(self.format).options(
            **{**UNLIMITED_FILE_AGE_OPTIONS, **self.options}
        )
        return _select_schema_columns(reader.load(self.path, schema=schema), schema)


def _select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, dropping any added by partition discovery."""
    return df.select(*(f"`{name}`" for name in schema.names))


def read_readings(
    spark: SparkSession, source: Source, placement_column: str = "out_in"
) -> DataFrame:
    """Read a temperature log. Some loggers name the indoor/outdoor column ``out/in``."""
    schema = schemas.build_struct(
        schemas.MEASUREMENT, **{placement_column: schemas.STRING}
    )
    return source.read(spark, schema).withColumnRenamed(placement_column, "out_in")
