"""Catalog access to the posting table and ad hoc SQL over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.operators.extract import posting_columns


def register_posting_table(spark: SparkSession, name: str, path: str) -> None:
    """Register (or re-register) the Parquet folder at ``path`` as table
    ``name``.  The schema is merged over all files, so columns that later
    files add (such as lineage columns) appear; re-registering after new
    files land picks up their columns, and the cached file listing is
    refreshed.  A table of that name that holds its own data, or that lies
    elsewhere, belongs to someone else: it is left alone and this raises."""
    quoted = path.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        where = about.get("Location", "").split(":", 1)[-1].lstrip("/").rstrip("/")
        if about.get("Type") != "EXTERNAL" or where != path.split(":", 1)[-1].lstrip("/").rstrip("/"):
            raise ValueError(f"table {name} exists and is not the posting table at {path}")
        spark.sql(f"DROP TABLE {name}")  # external: only its entry goes
    spark.sql(f"CREATE TABLE {name} USING parquet OPTIONS (path '{quoted}', mergeSchema 'true')")
    spark.sql(f"REFRESH TABLE {name}")


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """``(ordinal, column_name, data_type, nullable)`` of a registered table."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(fields)]
    schema = T.StructType([
        T.StructField("ordinal", T.IntegerType()), T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()), T.StructField("nullable", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def run_sql(spark: SparkSession, sql: str) -> DataFrame:
    """Run a user's SQL statement against the registered tables."""
    return spark.sql(sql)


# A statement a user might submit: profile of each class code.
CLASS_CODE_PROFILE_SQL = """
SELECT classcode,
       count(*) AS postings,
       count(DISTINCT upper(trim(position))) AS positions,
       min(start_date) AS first_date,
       max(start_date) AS last_date
FROM postings
GROUP BY classcode
"""


def sql_over_postings(spark: SparkSession, tables_dir: str, sql: str = CLASS_CODE_PROFILE_SQL) -> DataFrame:
    """Run ``sql`` with the stored posting table registered as ``postings``;
    an entry made for this statement is taken out again."""
    known = spark.catalog.tableExists("postings")
    register_posting_table(spark, "postings", f"{tables_dir.rstrip('/')}/postings.parquet")
    result = run_sql(spark, sql)
    if not known:
        spark.sql("DROP TABLE postings")
    return result


def register_extracted_view(spark: SparkSession, table: str, text_col: str, view: str,
                            keep: tuple[str, ...] = ()) -> DataFrame:
    """Expose the field extractors to SQL users: a temporary view ``view`` with
    the ``keep`` columns of ``table`` and the 13 posting columns extracted
    from ``text_col`` (the extraction runs as native expressions when the view
    is queried)."""
    df = spark.table(table).select(*[F.col(c) for c in keep], *posting_columns(F.col(text_col)))
    df.createOrReplaceTempView(view)
    return df
