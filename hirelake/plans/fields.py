"""Field-extraction jobs over stored text tables.

Each job reads a table of landed texts and returns one row per input row with
its key and the extracted field(s).  Extraction is a narrow projection of
native expressions, so these jobs scale with the number of scan splits; see
:func:`hirelake.plans.session.spread` for tables with too few of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import fields as fx
from hirelake.operators.extract import posting_columns
from hirelake.plans.session import spread
from hirelake.sources.tables import read_table


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "text_files").select("path", "value"))


def _one(spark: SparkSession, tables_dir: str, name: str, fn: Callable[[Column], Column]) -> DataFrame:
    return _texts(spark, tables_dir).select("path", fn(F.col("value")).alias(name))


def file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "file_name", fx.file_name)


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "position", fx.position)


def class_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "classcode", fx.class_code)


def start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "start_date", fx.start_date)


def salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = fx.salary(F.col("value"))
    return _texts(spark, tables_dir).select("path", s["salary_start"].alias("salary_start"),
                                            s["salary_end"].alias("salary_end"))


def requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "req", fx.requirements)


def benefits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "benefits", fx.benefits)


def duties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "duties", fx.duties)


def selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "selection", fx.selection)


def experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "experience_length", fx.experience)


def education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "education_length", fx.education)


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "application_location", fx.location)


def loose_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "heading", fx.loose_heading)


def loose_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "position", fx.loose_position)


def loose_class_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one(spark, tables_dir, "classcode", fx.loose_class_code)


def document_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve extractors over the free-text ``documents`` table."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", *posting_columns(F.col("text")))


def page_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve extractors over raw page markup, as stored."""
    pages = spread(read_table(spark, tables_dir, "pages").select("page_id", "html"))
    return pages.select("page_id", *posting_columns(F.col("html")))


# Titles rendered per order, by o_orderkey % 7.
RENDER_TITLES = ["Data Engineer", "Product Manager", "Risk Analyst", "Web Developer",
                 "Cloud Architect", "Data Scientist", "Sales Director"]


def render_order_postings(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """One labelled posting text per order, built from the order, its
    customer's nation and arithmetic on the order key (a reproducible load
    generator for the extractors)."""
    k = F.col("o_orderkey")
    low = F.lit(60000) + F.pmod(k, F.lit(97)) * 1000
    high = low + 10000 + F.pmod(k, F.lit(31)) * 1000
    places = customer.select("c_custkey", "c_nationkey").join(
        nation.select("n_nationkey", "n_name"), customer.c_nationkey == nation.n_nationkey, "left")
    joined = orders.select("o_orderkey", "o_custkey", "o_orderdate").join(
        places, orders.o_custkey == places.c_custkey, "left")
    titles = F.array(*[F.lit(t) for t in RENDER_TITLES])
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Position: "), F.element_at(titles, (F.pmod(k, F.lit(7)) + 1).cast("int"))),
        F.concat(F.lit("Class Code: "), F.lpad(F.pmod(k, F.lit(997)).cast("string"), 4, "0")),
        F.concat(F.lit("Salary Range: "), F.format_number(low, 0), F.lit(" - "), F.format_number(high, 0)),
        F.concat(F.lit("Start Date: "), F.coalesce(F.date_format("o_orderdate", "MMMM d, yyyy"), F.lit(""))),
        F.concat(F.lit("Application Location: "), F.coalesce(F.col("n_name"), F.lit(""))),
    )
    return joined.select("o_orderkey", text.alias("text"))


def rendered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render a posting per order and extract five fields back from it."""
    orders = spread(read_table(spark, tables_dir, "orders"))
    texts = render_order_postings(orders, read_table(spark, tables_dir, "customer"),
                                  read_table(spark, tables_dir, "nation"))
    t = F.col("text")
    sal = fx.salary(t)
    return texts.select("o_orderkey", fx.position(t).alias("position"), fx.class_code(t).alias("classcode"),
                        sal["salary_start"].alias("salary_start"), sal["salary_end"].alias("salary_end"),
                        fx.start_date(t).alias("start_date"), fx.location(t).alias("application_location"))
