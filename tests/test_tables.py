"""Whole stored tables through the extractors and reports, checked against
a scan by position and the DuckDB statements kept beside the reports."""

import os

import pytest
from pyspark.sql import functions as F

from compare import SQL_DIR, duckdb_rows, load_sql, same_bag
from hirelake.operators.extract import posting_columns
from hirelake.plans import fields, reports
from section_scanner import LABELLED, section


@pytest.mark.parametrize("table,key,text", [("text_files", "path", "value"), ("documents", "doc_id", "text"),
                                            ("pages", "page_id", "html")])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extractors_on_stored_texts(spark, data_root, folder, table, key, text):
    df = spark.read.parquet(os.path.join(data_root, folder, f"{table}.parquet"))
    for r in df.select(key, text, *posting_columns(F.col(text))).collect():
        assert [r[name] for name in LABELLED] == [section(r[text], name) for name in LABELLED], r[key]


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_match_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    got = [tuple(r) for r in getattr(reports, name)(spark, tables).collect()]
    want = duckdb_rows(tables, load_sql(name), ["postings", "skill_supply", "text_files"])
    ok, msg = same_bag(got, want)
    assert ok, msg


def test_rendered_orders_recover_values(spark, small_tables):
    out = fields.rendered_orders(spark, small_tables)
    orders = spark.read.parquet(f"{small_tables}/orders.parquet")
    k = F.col("o_orderkey")
    titles = F.array(*[F.lit(t) for t in fields.RENDER_TITLES])
    low = F.lit(60000) + (k % 97) * 1000
    want = orders.select(
        "o_orderkey",
        F.element_at(titles, (k % 7 + 1).cast("int")).alias("position"),
        F.lpad((k % 997).cast("string"), 4, "0").alias("classcode"),
        low.cast("double").alias("salary_start"),
        (low + 10000 + (k % 31) * 1000).cast("double").alias("salary_end"),
        F.to_date("o_orderdate").alias("start_date"))
    got = out.drop("application_location")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert out.count() == orders.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sql_functions_equal_column_extractors(spark, data_root, folder):
    from hirelake.functions import fields as fx

    names = fx.register_sql_functions(spark)
    texts = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet")).select("text").unionByName(
        spark.read.parquet(os.path.join(data_root, folder, "text_files.parquet")).select(F.col("value").alias("text")))
    texts.createOrReplaceTempView("texts_for_sql_functions")
    via_sql = spark.sql("SELECT text, " + ", ".join(f"{n}(text) AS {n}" for n in names)
                        + " FROM texts_for_sql_functions")
    via_columns = texts.select("text", *[getattr(fx, n.removeprefix("posting_"))(F.col("text")).alias(n)
                                         for n in names])
    assert via_sql.exceptAll(via_columns).count() == 0
    assert via_columns.exceptAll(via_sql).count() == 0
    rows_sql = spark.sql("SELECT text, p.* FROM (SELECT text, posting_fields(text) AS p "
                         "FROM texts_for_sql_functions)")
    rows_columns = texts.select("text", *posting_columns(F.col("text")))
    assert rows_sql.columns == rows_columns.columns
    assert rows_sql.exceptAll(rows_columns).count() == 0 and rows_columns.exceptAll(rows_sql).count() == 0
