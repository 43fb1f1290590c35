"""Report jobs over the stored posting table (``postings``) and the caller's
skill supply table (``skill_supply``)."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import analytics as an
from hirelake.operators import clusters, json_fields, quality, search, similar, skills, timelines
from hirelake.plans.session import checkpoint_root
from hirelake.sources.tables import read_table


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postings")


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.market_summary(_postings(spark, tables_dir))


def education_experience_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.education_experience_cube(_postings(spark, tables_dir))


def hiring_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.hiring_trends(_postings(spark, tables_dir))


def salary_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.salary_benchmark(_postings(spark, tables_dir))


def job_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.job_board(_postings(spark, tables_dir))


def top_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_positions(_postings(spark, tables_dir))


def salary_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.salary_by_location(_postings(spark, tables_dir))


def salary_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.salary_band_histogram(_postings(spark, tables_dir))


def salary_outliers_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.salary_outliers_by_position(_postings(spark, tables_dir))


def application_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.application_channels(_postings(spark, tables_dir))


def salary_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.salary_trend_by_month(_postings(spark, tables_dir))


def degree_mix_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.degree_mix_by_position(_postings(spark, tables_dir))


def experience_salary_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.experience_salary_curve(_postings(spark, tables_dir))


def postings_per_class_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.postings_per_class_code(_postings(spark, tables_dir))


def approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_salary_quantiles(_postings(spark, tables_dir))


def approx_distinct_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_distinct_positions(_postings(spark, tables_dir))


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.field_fill_rates(_postings(spark, tables_dir))


def duplicate_postings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.duplicate_postings_report(_postings(spark, tables_dir))


def distinct_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.distinct_postings(_postings(spark, tables_dir))


def requirements_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.text_or_empty_column(_postings(spark, tables_dir), "req")


def skill_demand_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skill_demand_by_month(_postings(spark, tables_dir))


def skill_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skill_pair_cooccurrence(_postings(spark, tables_dir))


def salary_premium_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.salary_premium_by_skill(_postings(spark, tables_dir))


def skills_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skills_gap(_postings(spark, tables_dir), read_table(spark, tables_dir, "skill_supply"))


def top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.top_skills(_postings(spark, tables_dir))


def title_code_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.title_code_clusters(_postings(spark, tables_dir))


def salary_kmeans_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.salary_kmeans_bands(_postings(spark, tables_dir))


def validate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the posting table; clean and quarantined rows are written to a
    fresh folder below the shared checkpoint folder."""
    run = f"{checkpoint_root(spark).rstrip('/')}/validate_postings/{uuid.uuid4().hex}"
    return quality.validate_postings(_postings(spark, tables_dir), run)


def record_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields that landed JSON records really carry."""
    return json_fields.discover_fields(read_table(spark, tables_dir, "json_files"))


def job_terms_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.job_terms_history(_postings(spark, tables_dir))


def search_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten landed text postings that match each supplied skill best.  The
    search index goes to a fresh folder below the shared checkpoint folder."""
    index = f"{checkpoint_root(spark).rstrip('/')}/search_postings/{uuid.uuid4().hex}"
    search.build_index(read_table(spark, tables_dir, "text_files"), index)
    supply = skills.normalize_supply(read_table(spark, tables_dir, "skill_supply"))
    return search.search(spark, index, supply, phrase="skill")


def similar_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar other postings for every posting on the job board."""
    return similar.similar_postings(read_table(spark, tables_dir, "board_postings"))


def report_sql(name: str) -> str:
    """The DuckDB statement that states what report ``name`` returns, over
    views named after the stored tables (kept beside the reports as
    ``sql/<name>.sql``)."""
    return (Path(__file__).resolve().parent / "sql" / f"{name}.sql").read_text()


def hourly_salary_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.hourly_salary_postings(_postings(spark, tables_dir))
