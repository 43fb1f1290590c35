"""Streaming jobs over the stored tables, run to the end of their input.

Each job reads a stored table as a stream, runs the streaming transform from
:mod:`hirelake.streaming.landed` with its own checkpoint, and returns the
committed result.  Checkpoints and outputs live in a fresh folder below the
session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.session import checkpoint_root
from hirelake.schemas import LANDED_TEXT, POSTING, POSTING_COLUMNS
from hirelake.sources.tables import read_table, stream_table
from hirelake.streaming import landed as st


def _run_folder(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def arrivals_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per source folder and UTC hour."""
    run = _run_folder(spark, "arrivals_per_window")
    result = st.run_windowed(st.arrivals_per_window(st.landed_files(spark, tables_dir)),
                             f"{run}/out", f"{run}/_checkpoint")
    w = F.to_timestamp(F.lit(result.watermark)) if result.watermark else None
    tail = st.landed_files(spark, tables_dir, stream=False)
    if w is not None:
        tail = tail.where(F.col("modification_time") > w - F.expr("INTERVAL 1 HOUR"))
    return st.closed_and_open(spark, result, st.arrivals_per_window(tail), "window_end")


def arrival_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing bursts per source folder (30-minute inactivity gap)."""
    run = _run_folder(spark, "arrival_sessions")
    result = st.run_windowed(st.arrival_sessions(st.landed_files(spark, tables_dir)),
                             f"{run}/out", f"{run}/_checkpoint")
    batch = st.arrival_sessions(st.landed_files(spark, tables_dir, stream=False))
    return st.closed_and_open(spark, result, batch, "session_end")


def salary_sliding_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary midpoint of landed text postings per 7-day window."""
    run = _run_folder(spark, "salary_sliding_mean")
    texts = stream_table(spark, tables_dir, "text_files", LANDED_TEXT)
    result = st.run_windowed(st.salary_sliding_mean(texts), f"{run}/out", f"{run}/_checkpoint")
    tail = read_table(spark, tables_dir, "text_files")
    if result.watermark:
        w = F.to_timestamp(F.lit(result.watermark))
        tail = tail.where(F.col("modification_time") > w - F.expr("INTERVAL 7 DAYS"))
    return st.closed_and_open(spark, result, st.salary_sliding_mean(tail), "window_end")


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text postings landing more than 90 days after the date they carry."""
    run = _run_folder(spark, "late_files")
    texts = stream_table(spark, tables_dir, "text_files", LANDED_TEXT)
    return st.run_stateless(st.late_files(texts), f"{run}/out", f"{run}/_checkpoint")


def distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed text once, with its earliest copy and copy count."""
    run = _run_folder(spark, "distinct_texts")
    texts = stream_table(spark, tables_dir, "text_files", LANDED_TEXT)
    st.run_keyed_updates(st.distinct_texts(texts), f"{run}/changes", f"{run}/_checkpoint")
    latest = st.latest_per_key(spark.read.parquet(f"{run}/changes"), ["digest"])
    return latest.select("path", "modification_time", "copies")


def job_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom to alert about each new text posting, by the skills it asks for."""
    run = _run_folder(spark, "job_alerts")
    texts = stream_table(spark, tables_dir, "text_files", LANDED_TEXT)
    st.run_job_alerts(texts, read_table(spark, tables_dir, "skill_supply"), f"{run}/alerts", f"{run}/_checkpoint")
    return st.read_alerts(spark, f"{run}/alerts").select("path", "landed", "skill", "candidates")


def job_board_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job board, maintained from the posting table read as a stream."""
    run = _run_folder(spark, "job_board_upsert")
    postings = stream_table(spark, tables_dir, "postings", POSTING)
    st.run_job_board(postings, f"{run}/board", f"{run}/_checkpoint")
    return st.read_board(spark, f"{run}/board").select(*POSTING_COLUMNS)
