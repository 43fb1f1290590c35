"""Reading the stored tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file: its listing names the path itself."""
    listed = spark.read.format("binaryFile").load(path).select("path").first()
    return listed is not None and listed["path"].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a streaming source: files of the table arrive as
    micro-batches.  The table may be one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, table_path(tables_dir, name)):  # a stream opens folders only
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(table_path(tables_dir, name))
