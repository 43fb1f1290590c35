"""Streaming jobs and the decoding job on small tables built by the tests.

Landed-file rows below are made up for the tests, including corrupt bytes."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hirelake.operators.decode import decode_documents
from hirelake.sources.landing import select_documents

T0 = dt.datetime(2024, 1, 1, 0, 0)


def minutes(m):
    return T0 + dt.timedelta(minutes=m)


def landed_rows():
    return [("TEXT", f"t{i}", minutes(m), 10 * (i + 1)) for i, m in enumerate([0, 10, 39, 70, 71, 200, 230])] + \
           [("CSV", f"c{i}", minutes(m), 5) for i, m in enumerate([5, 36, 100])]


def write_table(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_decoder_isolates_bad_files_and_counts_errors(spark):
    rows = [("x/a.pdf", T0, 3, b"abc"), ("x/b.png", T0, 2, b"\xff\xfe"), ("x/c.jpg", T0, 0, None),
            ("x/d.pdf", T0, 0, b""), ("x/e.PDF", T0, 1, b"z"), ("x/f.pdf.bak", T0, 1, b"z"),
            ("x/g.tif", T0, 1, b"z"), ("x/h.tiff", T0, 2, "é".encode())]
    files = select_documents(spark.createDataFrame(rows, "path string, modification_time timestamp, "
                                                         "length bigint, content binary"))
    assert {r["path"]: r["kind"] for r in files.collect()} == {
        "x/a.pdf": "PDF", "x/b.png": "IMAGE", "x/c.jpg": "IMAGE", "x/d.pdf": "PDF", "x/h.tiff": "IMAGE"}
    obs = Observation("decode")
    out = {r["path"]: (r["extracted_text"], r["decode_error"])
           for r in decode_documents(files, "utf8", obs).collect()}
    assert out == {"x/a.pdf": ("abc", False), "x/b.png": ("", True), "x/c.jpg": ("", True),
                   "x/d.pdf": ("", False), "x/h.tiff": ("é", False)}
    assert obs.get == {"files": 5, "decode_errors": 2}


def test_decoding_runs_once_per_file_under_many_consumers(spark):
    rows = [(f"x/{i}.pdf", T0, 1, b"Position: Data Engineer") for i in range(4)]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    decoded = decode_documents(files, lambda content: content.decode()).where(F.col("decode_error") == F.lit(False))
    from hirelake.operators.extract import posting_columns
    plan = decoded.select(*posting_columns(F.col("extracted_text")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_callers_decoder_runs_on_every_file(spark):
    files = spark.createDataFrame([("x/a.pdf", b"abc"), ("x/b.pdf", b""), ("x/c.pdf", None)], "path string, content binary")
    got = {tuple(r) for r in decode_documents(files, lambda content: chr(content[0]) * 2, partitions=2).collect()}
    assert got == {("x/a.pdf", "aa", False), ("x/b.pdf", "", True), ("x/c.pdf", "", True)}
    with pytest.raises(ValueError):
        decode_documents(files, "unknown")


def test_streaming_decode_reports_errors_per_batch(spark, scratch_dir):
    from hirelake.plans import ingest

    folder = os.path.join(scratch_dir, "pdf")
    os.makedirs(folder)
    for name, data in [("a.pdf", b"Position: Data Engineer"), ("b.pdf", b"\xff\xfe\xfa"), ("c.PDF", b"x")]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    table, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    query = ingest.ingest_available(spark, ingest.LandingFolders(pdf=folder), table, ckpt, pdf_decoder="utf8")
    metrics = [p["observedMetrics"]["pdf_decode"].asDict() for p in query.recentProgress
               if (p.get("observedMetrics") or {}).get("pdf_decode")]
    assert {"files": 2, "decode_errors": 1} in metrics
    assert sorted(r[0] for r in spark.read.parquet(table).select("position").collect()) == ["", "Data Engineer"]


def test_decode_by_kind_uses_each_kinds_decoder(spark):
    from hirelake.operators.decode import decode_by_kind

    rows = [("x/a.pdf", T0, 1, b"pdf text"), ("x/b.png", T0, 1, b"\xff"), ("x/c.jpg", T0, 1, b"ocr text")]
    files = select_documents(spark.createDataFrame(rows, "path string, modification_time timestamp, "
                                                         "length bigint, content binary"))
    obs = Observation("by_kind")
    got = {tuple(r) for r in decode_by_kind(files, "utf8", "utf8", obs).collect()}
    assert got == {("x/a.pdf", "PDF", "pdf text", False), ("x/b.png", "IMAGE", "", True),
                   ("x/c.jpg", "IMAGE", "ocr text", False)}
    assert obs.get == {"files": 3, "decode_errors": 1}


def test_folder_tables_stream_like_single_files(spark, small_tables, scratch_dir):
    from hirelake.plans import streams

    for name in ("text_files", "json_files", "csv_files", "binary_files", "postings"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (streams.late_files, streams.distinct_texts, streams.job_board_upsert, streams.arrivals_per_window):
        one, many = (sorted(map(repr, job(spark, folder).collect())) for folder in (small_tables, scratch_dir))
        assert one == many and one, job.__name__
