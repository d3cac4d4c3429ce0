"""Readers of the raw inputs.

The loaders receive each input as a table: relational tables and the change
log as Parquet (or over JDBC), document collections as Extended JSON exports,
REST resources as JSON responses, and the messenger exports as CSV. Each
reader returns a DataFrame whose columns are bound by name.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there; any other failure is raised.

    A partitioned write of no rows leaves a folder without files, which counts as nothing unless a schema is given.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 1,
              properties: dict | None = None) -> DataFrame:
    """A relational table over JDBC, split into ``partitions`` range reads on ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()


def read_documents(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """An Extended JSON export (JSON Lines, or one array per file with ``multiline``).

    The schema is declared, as inferred schemas sort struct fields by name and
    would change which field an embedded object collapses to.
    """
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def read_csv_text(spark: SparkSession, path: str, unreadable: str | None = None) -> DataFrame:
    """A CSV export with a header row, every column as text; typing happens in staging.

    An empty field is NULL, a quoted empty field is empty text. With ``unreadable``
    a column of that name holds the text of records that do not fit the header.
    """
    # Stands for an empty field while parsing; it must be a text that no field holds.
    reader = spark.read.options(header=True, multiLine=True, escape='"', inferSchema=False, nullValue="\0")
    if unreadable:
        columns = [*reader.csv(path).columns, unreadable]
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).option("columnNameOfCorruptRecord", unreadable)
    return reader.csv(path)
