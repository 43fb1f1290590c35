"""Projections that turn text or records into posting rows.

All of them are ``DataFrame -> DataFrame`` and contain no shuffle, so they
serve batch and streaming input alike and keep ingest a narrow, map-only
stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.fields import FIELDS, FieldExtractor
from hirelake.functions.text import strip
from hirelake.schemas import POSTING


def posting_columns(text: Column, fields: dict[str, FieldExtractor] | None = None) -> list[Column]:
    """The 13 posting columns extracted from one text column, in posting order.

    ``fields`` maps posting column to extractor (default: every standard
    field).  A missing field is NULL; the salary extractor fills both bounds.
    """
    fields = FIELDS if fields is None else fields
    out = []
    for spec in POSTING.fields:
        name = spec.name
        if name in ("salary_start", "salary_end"):
            value = fields["salary"](text)[name] if "salary" in fields else F.lit(None)
        elif name in fields:
            value = fields[name](text)
        else:
            value = F.lit(None)
        out.append(value.cast(spec.dataType).alias(name))
    return out


def extract_postings(df: DataFrame, text_col: str = "value", keep: list[str] | None = None,
                     fields: dict[str, FieldExtractor] | None = None) -> DataFrame:
    """One posting row per input row: ``keep`` columns, then the 13 fields of
    ``text_col``.  Never drops or fails a row."""
    keep = keep or []
    return df.select(*[F.col(c) for c in keep], *posting_columns(F.col(text_col), fields))


def record_start_date(s: Column) -> Column:
    """A record's start date text as a calendar date: ``yyyy``, ``yyyy-M`` or
    ``yyyy-M-d`` (1 or 2 digit month and day; a time may follow the day after a
    space or ``T``), after trimming; anything else is NULL."""
    t = strip(s)
    shape = r"(?s)^[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[ T].*)?)?)?$"
    return F.when(t.rlike(shape), t.try_cast("date"))


def normalize_records(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type and rename structured records to posting rows: salaries as double,
    start date parsed, ``notes`` renamed to ``benefits``; ``end_date``,
    ``job_type`` and ``school_type`` dropped.  Text is passed through as is."""
    keep = keep or []
    return df.select(
        *[F.col(c) for c in keep],
        F.col("file_name"),
        F.col("position"),
        F.col("classcode"),
        F.col("salary_start").cast("double").alias("salary_start"),
        F.col("salary_end").cast("double").alias("salary_end"),
        record_start_date(F.col("start_date")).alias("start_date"),
        F.col("req"),
        F.col("notes").alias("benefits"),
        F.col("duties"),
        F.col("selection"),
        F.col("experience_length"),
        F.col("education_length"),
        F.col("application_location"),
    )


def keep_rows(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, as ``columns``.

    For conditions over columns that extraction derives from long texts.  An
    ordinary filter on such a column is pushed beneath the projection that
    computes it, so every row would run the extraction once for the filter
    and again for the output.  Emitting kept rows through a generator (one
    element or none per row) keeps a single evaluation.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))
