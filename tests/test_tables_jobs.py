"""Catalog registration, validation output, the live job board and
backfill-then-stream, on small inputs built by the tests."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from hirelake.operators.quality import RULES, clean_rows, quarantined_rows, validate_postings
from hirelake.plans import catalog, ingest
from hirelake.schemas import POSTING, POSTING_COLUMNS


def posting_rows(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(POSTING.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in POSTING.fieldNames()))
    return spark.createDataFrame(full, POSTING)


def test_catalog_table_picks_up_added_columns(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "postings")
    base = posting_rows(spark, [{"position": "Dev", "classcode": "1"}])
    base.write.parquet(folder)
    catalog.register_posting_table(spark, "t_catalog_check", folder)
    assert len(spark.table("t_catalog_check").columns) == 13
    base.withColumn("source_type", F.lit("TEXT")).withColumn("source_path", F.lit("p")) \
        .write.mode("append").parquet(folder)
    catalog.register_posting_table(spark, "t_catalog_check", folder)
    cols = [tuple(r) for r in catalog.table_columns(spark, "t_catalog_check").collect()]
    assert [c[1] for c in cols] == POSTING_COLUMNS + ["source_type", "source_path"]
    assert cols[3][2] == "double" and cols[5][2] == "date" and all(c[3] for c in cols)
    assert catalog.run_sql(spark, "SELECT count(*) FROM t_catalog_check").first()[0] == 2
    assert os.path.exists(folder)


def test_validation_splits_rows_and_counts_rules(spark, scratch_dir):
    d = dt.date(2024, 1, 1)
    rows = [
        {"position": "Dev", "classcode": "1", "salary_start": 1.0, "salary_end": 2.0, "start_date": d},
        {"position": "  ", "classcode": "", "salary_start": 3.0, "salary_end": 2.0, "start_date": d},
        {"position": None, "classcode": None, "salary_start": None, "salary_end": 2.0},
        {"position": "Dev", "classcode": "1", "salary_start": 1.0, "salary_end": 2.0, "start_date": d},
    ]
    out = os.path.join(scratch_dir, "validated")
    counts = dict(tuple(r) for r in validate_postings(posting_rows(spark, rows), out).collect())
    assert counts == {"no_position": 2, "no_salary": 0, "partial_salary": 1, "reversed_salary": 1,
                      "no_start_date": 1, "no_classcode": 2, "valid": 2}
    assert clean_rows(spark, out).count() == 2
    bad = quarantined_rows(spark, out)
    assert bad.count() == 2 and set(bad.columns) == set(POSTING_COLUMNS) | {"reasons"}
    assert set(RULES) == set(counts) - {"valid"}


def test_backfill_then_stream_writes_each_file_once(spark, scratch_dir):
    root = os.path.join(scratch_dir, "text")
    os.makedirs(root)
    for i in range(3):
        with open(os.path.join(root, f"old{i}.txt"), "w") as f:
            f.write(f"Position: Old Role {i}\n")
    table, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    query = ingest.backfill_then_stream(spark, ingest.LandingFolders(text=root), table, ckpt, trigger_seconds=0.5)
    try:
        assert ingest.read_posting_table(spark, table).count() == 3
        with open(os.path.join(root, "new.txt"), "w") as f:
            f.write("Position: New Role\n")
        time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    positions = sorted(r[0] for r in ingest.read_posting_table(spark, table).select("position").collect())
    assert positions == ["New Role", "Old Role 0", "Old Role 1", "Old Role 2"]


def test_command_line_backfill(spark, scratch_dir):
    from hirelake.__main__ import main

    root = os.path.join(scratch_dir, "text")
    os.makedirs(root)
    with open(os.path.join(root, "a.txt"), "w") as f:
        f.write("Position: Data Engineer\nClass Code: 0417\n")
    table, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    main(["ingest", "--text", root, "--table", table, "--checkpoint", ckpt, "--backfill", "--lineage",
          "--partition-by", "source_type"])
    row = spark.read.parquet(table).first()
    assert (row["position"], row["classcode"], row["source_type"]) == ("Data Engineer", "0417", "TEXT")
    assert os.path.isdir(os.path.join(table, "source_type=TEXT"))


def test_extracted_view_serves_sql(spark):
    # Made-up posting text for the test.
    spark.createDataFrame([("a", "Position: Data Engineer\nClass Code: 0417\nSalary Range: 1 - 3")],
                          "path string, value string").createOrReplaceTempView("landed_texts_check")
    catalog.register_extracted_view(spark, "landed_texts_check", "value", "texts_as_postings", keep=("path",))
    row = catalog.run_sql(spark, "SELECT path, position, classcode, (salary_start + salary_end) / 2 AS mid "
                                 "FROM texts_as_postings").first()
    assert tuple(row) == ("a", "Data Engineer", "0417", 2.0)


def test_command_line_runs_a_report(spark, small_tables, scratch_dir):
    from hirelake.__main__ import main
    from hirelake.plans import reports

    out = os.path.join(scratch_dir, "bench")
    main(["run", "salary_benchmark", "--tables", small_tables, "--output", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in reports.salary_benchmark(spark, small_tables).collect())


def test_validation_of_all_clean_rows(spark, scratch_dir):
    d = dt.date(2024, 1, 1)
    rows = [{"position": "Dev", "classcode": "1", "salary_start": 1.0, "salary_end": 2.0, "start_date": d}]
    out = os.path.join(scratch_dir, "validated")
    counts = dict(tuple(r) for r in validate_postings(posting_rows(spark, rows), out).collect())
    assert counts["valid"] == 1 and sum(counts.values()) == 1
    assert quarantined_rows(spark, out).count() == 0 and clean_rows(spark, out).count() == 1


def test_other_tables_named_postings_are_left_alone(spark, small_tables):
    spark.sql("CREATE TABLE postings AS SELECT 1 AS mine")
    try:
        with pytest.raises(ValueError):
            catalog.sql_over_postings(spark, small_tables)
        assert spark.table("postings").first()["mine"] == 1
    finally:
        spark.sql("DROP TABLE postings")
    assert catalog.sql_over_postings(spark, small_tables).count() > 0
    assert not spark.catalog.tableExists("postings")
