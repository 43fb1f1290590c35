"""Plan shapes: extraction stays in generated JVM code, reports combine
map-side and scan only the columns they use, and skewed keys give the same
answers as plain SQL."""

import contextlib
import io
import os
import random
import re

import duckdb
from pyspark.sql import functions as F

from compare import same_bag
from hirelake.operators import analytics as an
from hirelake.operators.extract import posting_columns
from hirelake.plans import reports
from hirelake.schemas import POSTING


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_has_no_python_and_is_generated(spark, small_tables):
    texts = spark.read.parquet(f"{small_tables}/text_files.parquet")
    plan = executed(texts.select(*posting_columns(F.col("value"))))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_reports_aggregate_map_side_and_prune_columns(spark, small_tables):
    for name, columns in [("hiring_trends", {"position", "start_date"}),
                          ("salary_outliers_by_position",
                           {"position", "classcode", "file_name", "salary_start", "salary_end"}),
                          ("skill_demand_by_month", {"req", "start_date"}),
                          ("market_summary", {"education_length", "experience_length", "salary_start", "salary_end"})]:
        df = getattr(reports, name)(spark, small_tables)
        plan = executed(df)
        assert "partial_" in plan, name
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain("formatted")
        read = set()
        for schema in re.findall(r"ReadSchema: struct<([^>]*)>", buf.getvalue()):
            read |= {c.split(":")[0] for c in schema.split(",")}
        assert read == columns, (name, read)


def test_hot_title_and_code_give_exact_answers(spark, scratch_dir):
    # Made-up postings where one title and one class code hold a third of all rows.
    rng = random.Random(9)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        title = "Data Engineer" if hot else f"Title {rng.randint(0, 300)}"
        code = "0417" if hot else f"{rng.randint(0, 999):04d}"
        low = float(rng.randint(40, 200) * 1000)
        rows.append((None, title, code, low, low + 10000.0, None, None, None, None, None, None, None, None))
    path = os.path.join(scratch_dir, "postings.parquet")
    spark.createDataFrame(rows, POSTING).coalesce(1).write.parquet(path)
    postings = spark.read.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW postings AS SELECT * FROM read_parquet('{path}/*.parquet')")
    for name in ("salary_benchmark", "postings_per_class_code", "salary_outliers_by_position", "job_board"):
        got = [tuple(r) for r in getattr(an, name)(postings).collect()]
        want = [tuple(r) for r in con.execute(reports.report_sql(name)).fetchall()]
        ok, msg = same_bag(got, want)
        assert ok, (name, msg)


def test_title_normalisation_is_not_repeated_in_filters(spark, small_tables):
    for name in ("hiring_trends", "top_positions", "degree_mix_by_position", "approx_salary_quantiles",
                 "hourly_salary_postings", "salary_outliers_by_position"):
        plan = executed(getattr(reports, name)(spark, small_tables))
        assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_replace" in line], name


def test_listing_parallelism_respects_the_session(spark):
    from hirelake.plans.session import LISTING_PARALLELISM, bound_listing_parallelism

    previous = spark.conf.get(LISTING_PARALLELISM, None)
    try:
        spark.conf.set(LISTING_PARALLELISM, "123")
        bound_listing_parallelism(spark)
        assert spark.conf.get(LISTING_PARALLELISM) == "123"
        spark.conf.unset(LISTING_PARALLELISM)
        bound_listing_parallelism(spark)
        assert spark.conf.get(LISTING_PARALLELISM) == str(spark.sparkContext.defaultParallelism)
    finally:
        if previous is None:
            spark.conf.unset(LISTING_PARALLELISM)
        else:
            spark.conf.set(LISTING_PARALLELISM, previous)
