"""Landing-folder readers and the ingest job on small folders the tests write.

All file contents below are made up for the tests."""

import datetime as dt
import gzip
import inspect
import os
import time

import pytest
from pyspark.sql import functions as F

from hirelake.plans import ingest
from hirelake.schemas import POSTING_COLUMNS
from hirelake.sources import landing

POSTING_A = ("Position: Data Engineer\nClass Code: 0417\nSalary Range: 90,000 - 120,000\n"
             "Start Date: March 5, 2024\nRequirements\n- 3+ years of experience with python, sql\n"
             "Benefits & Perks\ngym\nSelection Process\ninterview\nApplication Location: Remote\n")
POSTING_B = "﻿SENIOR DATA ANALYST - LEAD\r\nPosted: 01/02/2024\r\nEmail: jobs@example.com\r\n"


def write(root, rel, data, mtime=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data.encode("utf-8") if isinstance(data, str) else data)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def landing_folders(root):
    t0 = dt.datetime(2024, 1, 1).timestamp()
    write(root, "text/2024/01/01/a.txt", POSTING_A, t0)
    write(root, "text/2024/01/02/b.TXT", POSTING_B, t0 + 60)
    write(root, "text/2024/01/02/noext", "  \n\n", t0 + 120)
    write(root, "text/2024/01/03/_hidden.txt", POSTING_A, t0 + 180)
    write(root, "text/2024/01/03/empty.txt", "", t0 + 240)
    write(root, "json/one.json", '{\n "file_name": "x", "position": "Dev", "classcode": 417,'
                                 ' "salary_start": "2", "salary_end": 3000000000, "start_date": "2024-3-4T10:00",'
                                 ' "notes": "n", "Position": "ignored"}', t0)
    write(root, "json/many.json", '[{"position": "A", "salary_start": 1}, {"position": "B", "salary_end": 2.5}]', t0 + 1)
    write(root, "json/lines.json", '{"position": "first"}\n{"position": "second"}\n', t0 + 2)
    write(root, "json/broken.json", '{"position": "cut', t0 + 3)
    write(root, "json/blank.json", "", t0 + 4)
    write(root, "json/emptyarr.json", "[]", t0 + 5)
    write(root, "csv/CLOUD ARCHITECT.csv",
          'A,B,C\r\nCLOUD ARCHITECT,"Architect, Cloud",6543,165000,$210000,2024-05-15\r\nshort,row\r\n'
          'x,y,z,1,2,2024-01-01,e,r,n,d,s,8+ years,j,PhD degree,sc,Remote,EXTRA', t0)
    return ingest.LandingFolders(text=os.path.join(root, "text"), json=os.path.join(root, "json"),
                                 csv=os.path.join(root, "csv"))


def test_text_reader_keeps_whole_files_and_skips_hidden_and_empty(spark, scratch_dir):
    f = landing_folders(scratch_dir)
    rows = {os.path.basename(r["path"]): r["value"] for r in landing.read_text_folder(spark, f.text).collect()}
    assert rows == {"a.txt": POSTING_A, "b.TXT": POSTING_B, "noext": "  \n\n"}


def test_texts_are_read_without_a_hadoop_job_for_each(spark, scratch_dir):
    with open(f"{scratch_dir}/a.txt", "wb") as f:
        f.write(b"\xef\xbb\xbfa\xff\r\nb\xc3")  # made up: a byte order mark and broken UTF-8
    read = landing.read_text_folder(spark, scratch_dir)
    assert "binaryFile" in read._jdf.queryExecution().executedPlan().toString()
    assert [r[0] for r in read.select(F.hex("value")).collect()] == ["EFBBBF61FF0D0A62C3"]


def test_compressed_texts_need_a_setting(spark, scratch_dir):
    with open(f"{scratch_dir}/plain.gz", "w") as f:
        f.write("ANALYST")  # only its name is that of a compressed file
    assert [r["value"] for r in landing.read_text_folder(spark, scratch_dir).collect()] == ["ANALYST"]
    os.makedirs(f"{scratch_dir}/packed")
    with gzip.open(f"{scratch_dir}/packed/b.txt.gz", "wb") as f:
        f.write(b"CLERK")
    with pytest.raises(Exception, match="compressedTexts"):
        landing.read_text_folder(spark, f"{scratch_dir}/packed").collect()
    spark.conf.set(landing.COMPRESSED_TEXTS, "true")
    try:
        assert [r["value"] for r in landing.read_text_folder(spark, f"{scratch_dir}/packed").collect()] == ["CLERK"]
    finally:
        spark.conf.unset(landing.COMPRESSED_TEXTS)


def test_json_reader_semantics(spark, scratch_dir):
    f = landing_folders(scratch_dir)
    rows = landing.read_json_folder(spark, f.json).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r["path"]), []).append(r)
    assert sorted(by_file) == ["broken.json", "lines.json", "many.json", "one.json"]
    one = by_file["one.json"][0]
    assert (one["classcode"], one["salary_start"], one["salary_end"], one["position"]) == ("417", None, None, "Dev")
    assert [r["position"] for r in by_file["many.json"]] == ["A", "B"]
    assert by_file["many.json"][1]["salary_end"] is None
    assert [r["position"] for r in by_file["lines.json"]] == ["first"]
    assert all(v is None for v in tuple(by_file["broken.json"][0])[1:])


def test_csv_reader_binds_by_position(spark, scratch_dir):
    f = landing_folders(scratch_dir)
    rows = landing.read_csv_folder(spark, f.csv).orderBy("file_name").collect()
    assert [r["file_name"] for r in rows] == ["CLOUD ARCHITECT", "short", "x"]
    cloud, short, x = rows
    assert (cloud["position"], cloud["salary_start"], cloud["salary_end"]) == ("Architect, Cloud", 165000, None)
    assert short["position"] == "row" and short["application_location"] is None
    assert x["application_location"] == "Remote" and x["education_length"] == "PhD degree"
    assert cloud["path"].endswith("/CLOUD ARCHITECT.csv")


def test_batch_ingest_equals_stream_and_rules(spark, scratch_dir):
    f = landing_folders(scratch_dir)
    batch = ingest.posting_rows(spark, f).collect()
    table, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    ingest.ingest_available(spark, f, table, ckpt)
    streamed = ingest.read_posting_table(spark, table).collect()
    assert sorted(map(tuple, batch), key=repr) == sorted(map(tuple, streamed), key=repr)
    texts = {tuple(r) for r in ingest.posting_rows(spark, ingest.LandingFolders(text=f.text)).collect()}
    assert texts == {
        ("position:_data_engineer_0417", "Data Engineer", "0417", 90000.0, 120000.0, dt.date(2024, 3, 5),
         "- 3+ years of experience with python, sql", "gym", None, "interview", "3 years", None, "Remote"),
        ("\ufeffsenior_data_analyst_lead_unknown", "SENIOR DATA ANALYST - LEAD", None, None, None, dt.date(2024, 1, 2),
         None, None, None, None, None, None, "jobs@example.com"),
        ("_unknown", "", *[None] * 11)}


def test_ingest_admits_one_file_every_ten_seconds_by_default():
    defaults = {n: p.default for n, p in inspect.signature(ingest.start_ingest).parameters.items()}
    assert (defaults["max_files_per_trigger"], defaults["trigger_seconds"]) == (1, 10.0)


def test_binary_folders_need_a_decoder(spark, scratch_dir):
    with pytest.raises(ValueError, match="decoder"):
        ingest.posting_rows(spark, ingest.LandingFolders(pdf=scratch_dir))


def test_rest_of_batch_ingest(spark, scratch_dir):
    f = landing_folders(scratch_dir)
    streamed = ingest.posting_rows(spark, f).collect()
    json_rows = {r["position"]: r for r in streamed if r["position"] in ("Dev", "A")}
    assert json_rows["Dev"]["start_date"] == dt.date(2024, 3, 4) and json_rows["Dev"]["benefits"] == "n"


def test_restart_adds_nothing_and_new_file_adds_its_rows(spark, scratch_dir):
    f = landing_folders(scratch_dir)
    table, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    ingest.ingest_available(spark, f, table, ckpt)
    first = ingest.read_posting_table(spark, table).count()
    ingest.ingest_available(spark, f, table, ckpt)
    assert ingest.read_posting_table(spark, table).count() == first
    write(f.text, "2024/02/01/new.txt", POSTING_B, time.time())
    write(f.text, "2024/01/01/a.txt", POSTING_B, time.time())  # edited file: known path, not read again
    ingest.ingest_available(spark, f, table, ckpt)
    after = ingest.read_posting_table(spark, table)
    assert after.count() == first + 1


def test_rate_limit_caps_files_per_batch(spark, scratch_dir):
    root = os.path.join(scratch_dir, "text")
    for i in range(5):
        write(root, f"f{i}.txt", f"Position: Role {i}\n", dt.datetime(2024, 1, 1).timestamp() + i)
    table, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    query = ingest.start_ingest(spark, ingest.LandingFolders(text=root), table, ckpt, available_now=True,
                                max_files_per_trigger=2)
    query.awaitTermination()
    sizes = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    assert sizes == [2, 2, 1]
    assert ingest.read_posting_table(spark, table).count() == 5


def test_lineage_columns_follow_posting_columns(spark, scratch_dir):
    f = landing_folders(scratch_dir)
    df = ingest.posting_rows(spark, f, lineage=True)
    assert df.columns == POSTING_COLUMNS + ["source_type", "source_path"]
    kinds = {r[0] for r in df.select("source_type").distinct().collect()}
    assert kinds == {"TEXT", "JSON", "CSV"}


def test_quarantine_keeps_unreadable_records_out(spark, scratch_dir):
    f = landing_folders(scratch_dir)
    paths = {k: os.path.join(scratch_dir, k) for k in ("p", "q", "m", "c")}
    q = ingest.start_records_with_quarantine(spark, ingest.LandingFolders(json=f.json, csv=f.csv),
                                             paths["p"], paths["q"], paths["m"], paths["c"])
    q.awaitTermination()
    good = spark.read.parquet(paths["p"]).count()
    bad = spark.read.parquet(paths["q"])
    assert [os.path.basename(r["path"]) for r in bad.collect()] == ["broken.json"]
    records = landing.read_json_folder(spark, f.json).count() + landing.read_csv_folder(spark, f.csv).count()
    assert good + bad.count() == records
    metrics = spark.read.parquet(paths["m"]).agg(F.sum("bad_records")).first()[0]
    assert metrics == 1


def test_ingest_plan_has_no_shuffle_or_python(spark, scratch_dir):
    f = landing_folders(scratch_dir)
    plan = ingest.posting_rows(spark, f)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_small_files_share_tasks(spark, scratch_dir):
    cores = spark.sparkContext.defaultParallelism
    for i in range(40 * cores):
        with open(f"{scratch_dir}/{i}.txt", "w") as f:
            f.write("DATA ENGINEER")
    found = landing.read_text_folder(spark, scratch_dir)
    assert found.rdd.getNumPartitions() <= cores + 1
    assert found.count() == 40 * cores


def test_a_long_backlog_takes_several_micro_batches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ingest, "BACKFILL_FILES", 2)
    os.makedirs(f"{scratch_dir}/text")
    for i in range(5):
        with open(f"{scratch_dir}/text/{i}.txt", "w") as f:
            f.write(f"DATA ENGINEER\nClass Code: {i}")
    query = ingest.ingest_available(spark, ingest.LandingFolders(text=f"{scratch_dir}/text"), f"{scratch_dir}/table",
                                    f"{scratch_dir}/checkpoint")
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [2, 2, 1]
    codes = ingest.read_posting_table(spark, f"{scratch_dir}/table").select("classcode").collect()
    assert sorted(r[0] for r in codes) == ["0", "1", "2", "3", "4"]


def test_long_texts_are_dealt_over_tasks(spark, scratch_dir):
    for i in range(400):
        with open(os.path.join(scratch_dir, f"posting_{i}.txt"), "w") as f:
            f.write("Position: Clerk\n" * (2000 if i % 10 == 0 else 10))
    tasks = (landing.read_text_folder(spark, scratch_dir).groupBy(F.spark_partition_id())
             .agg(F.sum(F.length("value")).alias("chars")).collect())
    chars = [t["chars"] for t in tasks]
    assert sum(chars) == 16 * (40 * 2000 + 360 * 10)
    assert max(chars) < sum(chars) / 2
