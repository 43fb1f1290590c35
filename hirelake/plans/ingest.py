"""Ingest jobs: landing folders -> the Parquet posting table.

One set of transforms serves backfill (batch) and continuous ingest
(Structured Streaming).  Per format:

* text: whole-file rows -> the twelve field extractors;
* JSON and CSV: fixed-schema records -> typed and renamed;
* PDF and image: binary files -> decoded text (``mapInArrow``) -> extractors.

The branches are unioned by column name and appended to an unpartitioned
Parquet folder.  The file sink and the query checkpoint together make every
file land exactly once, across restarts: a file is known by its path, so a
new file is read once and an edited one is not read again.  A checkpoint and
its output folder belong together; start a new pair, never a new checkpoint
on an old output folder.

Ingest contains no shuffle: every stage is a narrow scan -> project -> write.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators.decode import UTF8, Decoder, decode_documents
from hirelake.operators.extract import extract_postings, normalize_records
from hirelake.operators.landed_jobs import audit_files, has_text
from hirelake.plans import compaction
from hirelake.schemas import POSTING_COLUMNS, RECORD_COLUMNS
from hirelake.sources.landing import (
    IMAGE_GLOB,
    PDF_GLOB,
    read_binary_folder,
    read_csv_folder,
    read_json_folder,
    read_text_folder,
    select_documents,
)

#: New files per source that one micro-batch takes in where a long backlog is expected.
BACKFILL_FILES = 20_000


@dataclass(frozen=True)
class LandingFolders:
    """Landing folder per format; any subset may be configured."""

    text: str | None = None
    json: str | None = None
    csv: str | None = None
    pdf: str | None = None
    image: str | None = None


def _origin(rows: DataFrame) -> list[str]:
    return [c for c in ("path", "landed") if c in rows.columns]


def _with_lineage(rows: DataFrame, source_type: str) -> DataFrame:
    return rows.select(*POSTING_COLUMNS, F.lit(source_type).alias("source_type"),
                       F.col("path").alias("source_path"), *_origin(rows)[1:])


def text_posting_rows(docs: DataFrame, source_type: str = "TEXT") -> DataFrame:
    """Posting rows (plus lineage) from ``(path, value)`` documents."""
    return _with_lineage(extract_postings(docs, "value", keep=_origin(docs)), source_type)


def record_posting_rows(records: DataFrame, source_type: str) -> DataFrame:
    """Posting rows (plus lineage) from ``(path, <record fields>)``."""
    return _with_lineage(normalize_records(records, keep=_origin(records)), source_type)


def decoded_posting_rows(files: DataFrame, source_type: str, decoder: Decoder | None) -> DataFrame:
    """Posting rows (plus lineage) from binary files, decoded once each.  On a
    stream, every micro-batch reports its file and decode-error counts under
    ``<source>_decode`` in the query progress."""
    if decoder is None:
        raise ValueError(f"pass a decoder for {source_type} files")
    metrics = f"{source_type.lower()}_decode" if files.isStreaming else None
    decoded = decode_documents(files, decoder, metrics)
    return text_posting_rows(decoded.select("path", F.col("extracted_text").alias("value")), source_type)


def posting_rows(spark: SparkSession, folders: LandingFolders, stream: bool = False,
                 max_files_per_trigger: int | None = None, lineage: bool = False,
                 pdf_decoder: Decoder | None = None, image_decoder: Decoder | None = None) -> DataFrame:
    """The union (duplicates kept) of posting rows from every configured
    folder; with ``lineage`` the rows also carry ``source_type`` and
    ``source_path`` after the 13 posting columns."""
    opts = {"stream": stream, "max_files_per_trigger": max_files_per_trigger}
    frames = []
    if folders.text:
        frames.append(text_posting_rows(read_text_folder(spark, folders.text, **opts)))
    if folders.json:
        frames.append(record_posting_rows(read_json_folder(spark, folders.json, **opts), "JSON"))
    if folders.csv:
        frames.append(record_posting_rows(read_csv_folder(spark, folders.csv, **opts), "CSV"))
    if folders.pdf:
        frames.append(decoded_posting_rows(read_binary_folder(spark, folders.pdf, PDF_GLOB, **opts),
                                           "PDF", pdf_decoder))
    if folders.image:
        frames.append(decoded_posting_rows(read_binary_folder(spark, folders.image, IMAGE_GLOB, **opts),
                                           "IMAGE", image_decoder))
    if not frames:
        raise ValueError("configure at least one landing folder")
    union = functools.reduce(DataFrame.unionByName, frames)
    return union if lineage else union.select(*POSTING_COLUMNS)


def landed_postings(spark: SparkSession, folders: LandingFolders, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Posting rows of everything that landed as text, JSON or CSV (quoted line
    breaks included), with lineage and the time at which their file ``landed``."""
    opts = {"stream": stream, "max_files_per_trigger": max_files_per_trigger, "landing_time": True}
    frames = []
    if folders.text:
        frames.append(text_posting_rows(read_text_folder(spark, folders.text, **opts)))
    if folders.json:
        frames.append(record_posting_rows(read_json_folder(spark, folders.json, **opts), "JSON"))
    if folders.csv:
        frames.append(record_posting_rows(
            read_csv_folder(spark, folders.csv, quoted_line_breaks=True, **opts), "CSV"))
    return functools.reduce(DataFrame.unionByName, frames)


def landed_records(spark: SparkSession, folders: LandingFolders) -> DataFrame:
    """Records of all landed JSON and CSV files, quoted line breaks included."""
    return read_json_folder(spark, folders.json).unionByName(
        read_csv_folder(spark, folders.csv, quoted_line_breaks=True))


def landing_audit(spark: SparkSession, folders: LandingFolders, files: DataFrame,
                  documents: DataFrame | None = None, decoder: Decoder = UTF8) -> DataFrame:
    """What became of every landed file: reads the text, JSON and CSV
    ``folders`` and reconciles them with ``files``, a listing from outside Spark
    (``source``, ``path``), such as a storage inventory.  ``documents`` are the
    binary files among them with their ``content``.  See
    :func:`hirelake.operators.landed_jobs.audit_files`."""
    texts = read_text_folder(spark, folders.text)
    frames = [texts.select(F.lit("TEXT").alias("source"), "path", has_text(F.col("value")).alias("filled"))]
    any_field = F.greatest(*[F.col(c).isNotNull() for c in RECORD_COLUMNS])
    for source, records in (("JSON", read_json_folder(spark, folders.json)), ("CSV", read_csv_folder(spark, folders.csv))):
        frames.append(records.select(F.lit(source).alias("source"), "path", any_field.alias("filled")))
    if documents is not None:
        decoded = decode_documents(select_documents(documents), decoder)
        frames.append(decoded.select(F.lit("BINARY").alias("source"), "path", has_text(F.col("extracted_text")).alias("filled")))
    return audit_files(files, functools.reduce(DataFrame.unionByName, frames))


def start_ingest(spark: SparkSession, folders: LandingFolders, table_path: str, checkpoint_path: str,
                 trigger_seconds: float | None = 10.0, available_now: bool = False,
                 max_files_per_trigger: int | None = 1, lineage: bool = False,
                 pdf_decoder: Decoder | None = None, image_decoder: Decoder | None = None,
                 query_name: str | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Start the streaming ingest into ``table_path`` (append-only Parquet).

    ``available_now`` processes everything already landed and stops (a
    backfill); otherwise a processing-time trigger runs every
    ``trigger_seconds``.  ``max_files_per_trigger`` caps the new files each
    source admits per micro-batch (``None`` or 0: no cap).  ``partition_by`` lays the table out in
    folders by those columns (for example ``source_type`` with lineage), so
    readers filtering on them skip whole folders.
    """
    rows = posting_rows(spark, folders, stream=True, max_files_per_trigger=max_files_per_trigger,
                        lineage=lineage, pdf_decoder=pdf_decoder, image_decoder=image_decoder)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start(table_path)


def ingest_available(spark: SparkSession, folders: LandingFolders, table_path: str, checkpoint_path: str,
                     **options) -> StreamingQuery:
    """Ingest every file landed so far, exactly once, and wait for it.  Spark's
    driver holds the files of a micro-batch in memory, so a long backlog is taken
    in by several (``max_files_per_trigger``; ``None`` or 0: by one)."""
    options.setdefault("max_files_per_trigger", BACKFILL_FILES)
    query = start_ingest(spark, folders, table_path, checkpoint_path, available_now=True, **options)
    query.awaitTermination()
    return query


def backfill_then_stream(spark: SparkSession, folders: LandingFolders, table_path: str,
                         checkpoint_path: str, trigger_seconds: float = 10.0, **options) -> StreamingQuery:
    """Process the whole backlog in one run, then keep the same query (same
    checkpoint) ingesting files that land later.  Returns the running query."""
    options.setdefault("max_files_per_trigger", BACKFILL_FILES)
    ingest_available(spark, folders, table_path, checkpoint_path, **options)
    return start_ingest(spark, folders, table_path, checkpoint_path, trigger_seconds=trigger_seconds, **options)


def read_posting_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The posting table as committed: files of unfinished batches are never
    seen, and rows that compaction has moved are read from their new files."""
    return compaction.read_table(spark, table_path)


def quarantine_batch(records: DataFrame, batch_id: int, table_path: str, quarantine_path: str,
                     metrics_path: str) -> None:
    """Split one micro-batch of ``(path, source_type, <record fields>)``: a
    record with all 16 fields NULL is unreadable and goes to the quarantine
    table with its path and format; the others become posting rows.  Each
    output is written under ``batch_id=<id>`` with overwrite, so a replayed
    batch replaces its own earlier attempt instead of duplicating it."""
    records = records.persist()
    try:
        any_field = F.greatest(*[F.col(c).isNotNull() for c in RECORD_COLUMNS])
        flagged = records.withColumn("_bad", ~any_field)
        part = f"batch_id={batch_id}"
        (flagged.where(~F.col("_bad")).transform(normalize_records).write.mode("overwrite")
         .parquet(f"{table_path}/{part}"))
        (flagged.where("_bad").select("path", "source_type").write.mode("overwrite")
         .parquet(f"{quarantine_path}/{part}"))
        (flagged.groupBy("source_type").agg(F.count(F.when(F.col("_bad"), 1)).alias("bad_records"),
                                            F.count(F.lit(1)).alias("records"))
         .write.mode("overwrite").parquet(f"{metrics_path}/{part}"))
    finally:
        records.unpersist()


def start_records_with_quarantine(spark: SparkSession, folders: LandingFolders, table_path: str,
                                  quarantine_path: str, metrics_path: str, checkpoint_path: str,
                                  available_now: bool = True, trigger_seconds: float = 10.0,
                                  max_files_per_trigger: int | None = BACKFILL_FILES) -> StreamingQuery:
    """Stream JSON and CSV records; good ones to the posting table, unreadable
    ones to the quarantine table, per-batch counts to the metrics table."""
    opts = {"stream": True, "max_files_per_trigger": max_files_per_trigger}
    frames = []
    if folders.json:
        frames.append(read_json_folder(spark, folders.json, **opts).withColumn("source_type", F.lit("JSON")))
    if folders.csv:
        frames.append(read_csv_folder(spark, folders.csv, **opts).withColumn("source_type", F.lit("CSV")))
    records = functools.reduce(DataFrame.unionByName, frames)
    writer = (records.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, batch_id: quarantine_batch(df, batch_id, table_path,
                                                                  quarantine_path, metrics_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()
