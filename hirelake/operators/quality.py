"""Data-quality checks on posting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.text import strip
from hirelake.schemas import POSTING, POSTING_COLUMNS

# Rules a posting can fail, in report order; 'valid' counts rows failing none.
RULES = ["no_position", "no_salary", "partial_salary", "reversed_salary", "no_start_date", "no_classcode"]


def failed_rules(postings: DataFrame) -> DataFrame:
    """Posting columns plus ``reasons``: the names of every rule the row fails."""
    s, e = F.col("salary_start"), F.col("salary_end")
    checks = {
        "no_position": F.col("position").isNull() | (strip(F.col("position")) == ""),
        "no_salary": s.isNull() & e.isNull(),
        "partial_salary": s.isNull() != e.isNull(),
        "reversed_salary": F.coalesce(s > e, F.lit(False)),
        "no_start_date": F.col("start_date").isNull(),
        "no_classcode": F.col("classcode").isNull() | (F.col("classcode") == ""),
    }
    reasons = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return postings.select(*POSTING_COLUMNS, reasons.alias("reasons"))


def validate_postings(postings: DataFrame, output_path: str) -> DataFrame:
    """Check every posting in one pass and write it to ``output_path``
    (Parquet, overwritten) partitioned by ``status``: rows failing no rule
    under ``status=clean``, the others with their ``reasons`` under
    ``status=quarantine``.  Returns the row count per failed rule and for
    ``valid`` (0 when none), computed from the written table."""
    tagged = failed_rules(postings).withColumn(
        "status", F.when(F.size("reasons") == 0, "clean").otherwise("quarantine"))
    tagged.write.mode("overwrite").partitionBy("status").parquet(output_path)
    written = _validated(postings.sparkSession, output_path).select("reasons")
    counts = written.agg(*[F.count(F.when(F.array_contains("reasons", r), 1)).alias(r) for r in RULES],
                         F.count(F.when(F.size("reasons") == 0, 1)).alias("valid"))
    names = RULES + ["valid"]
    stacked = ", ".join(f"'{r}', `{r}`" for r in names)
    return counts.selectExpr(f"stack({len(names)}, {stacked}) as (reason, postings)")


VALIDATED = T.StructType(POSTING.fields + [T.StructField("reasons", T.ArrayType(T.StringType())),
                                          T.StructField("status", T.StringType())])


def _validated(spark, output_path: str) -> DataFrame:
    # An explicit schema reads the table even when a status has no rows.
    return spark.read.schema(VALIDATED).parquet(output_path)


def clean_rows(spark, output_path: str) -> DataFrame:
    """Rows of a validated table that failed no rule."""
    return _validated(spark, output_path).where(F.col("status") == "clean").drop("reasons", "status")


def quarantined_rows(spark, output_path: str) -> DataFrame:
    """Rows of a validated table that failed a rule, with ``reasons``."""
    return _validated(spark, output_path).where(F.col("status") == "quarantine").drop("status")
