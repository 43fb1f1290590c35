"""Schemas of landed documents, structured records and posting rows."""

from __future__ import annotations

from pyspark.sql import types as T

# A JSON or CSV posting record: 16 nullable fields, in CSV column order.
RECORD = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("classcode", T.StringType()),
    T.StructField("salary_start", T.IntegerType()),
    T.StructField("salary_end", T.IntegerType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("req", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("duties", T.StringType()),
    T.StructField("selection", T.StringType()),
    T.StructField("experience_length", T.StringType()),
    T.StructField("job_type", T.StringType()),
    T.StructField("education_length", T.StringType()),
    T.StructField("school_type", T.StringType()),
    T.StructField("application_location", T.StringType()),
])

# What a binary file source yields for one file.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType()),
])

# The posting row: 13 nullable columns, in this order.
POSTING = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("classcode", T.StringType()),
    T.StructField("salary_start", T.DoubleType()),
    T.StructField("salary_end", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("req", T.StringType()),
    T.StructField("benefits", T.StringType()),
    T.StructField("duties", T.StringType()),
    T.StructField("selection", T.StringType()),
    T.StructField("experience_length", T.StringType()),
    T.StructField("education_length", T.StringType()),
    T.StructField("application_location", T.StringType()),
])

POSTING_COLUMNS = [f.name for f in POSTING.fields]
RECORD_COLUMNS = [f.name for f in RECORD.fields]

# Landed-file tables: one row per file in a landing folder.
LANDED_TEXT = "path string, modification_time timestamp, length bigint, value string"
