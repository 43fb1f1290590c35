"""Search, timelines, merging, alerts, compaction and cross-fitting against
plain versions, on small tables made up for the tests."""

import collections
import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from hirelake.operators import learning, timelines
from hirelake.plans import ingest
from hirelake.schemas import POSTING, POSTING_COLUMNS

DAY = dt.date(2024, 1, 1)


def bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def postings(spark, rows):
    whole = [tuple(r.get(c) for c in POSTING_COLUMNS) for r in rows]
    return spark.createDataFrame(whole, POSTING)


def test_terms_history_follows_every_change(spark):
    r = random.Random(2)
    rows = [{"classcode": r.choice(["0417", "0417", "1", "", None]), "start_date": r.choice([None, *(DAY + dt.timedelta(d) for d in range(40))]),
             "file_name": r.choice([None, "a", "b"]), "position": r.choice([None, "", " data  engineer", "Data Engineer", "Cook"]),
             "salary_start": r.choice([None, 1.0, 1.0, 2.0]), "req": r.choice([None, "x"])} for _ in range(400)]
    least = lambda v: (v is not None, v if v is not None else "")
    terms = collections.defaultdict(dict)
    for row in sorted(rows, key=lambda x: [least(x.get(c)) for c in ("file_name", "position", "salary_start")]):
        if row["classcode"] and row["start_date"]:
            title = " ".join((row["position"] or "").split()).upper() or None
            terms[row["classcode"]][row["start_date"]] = (title, row["salary_start"], None)
    expected = []
    for code, days in terms.items():
        versions = []
        for day in sorted(days):
            if not versions or versions[-1][1] != days[day]:
                versions.append((day, days[day]))
        ends = [day - dt.timedelta(1) for day, _ in versions[1:]] + [None]
        expected += [(code, day, end, *t) for (day, t), end in zip(versions, ends)]
    table = postings(spark, rows + rows[:50]).repartition(5)
    assert bag(timelines.job_terms_history(table).collect()) == bag(expected)


def test_open_jobs_on_every_day(spark):
    r = random.Random(3)
    date = lambda: r.choice([None, "", "soon", *[str(DAY + dt.timedelta(d)) for d in range(30)], "2024-1-9 08:00"])
    rows = [(r.choice(["Cook", " cook ", "Data Engineer", None, ""]), date(), date()) for _ in range(300)]
    count = collections.defaultdict(lambda: [0, 0, 0])
    for title, start, end in rows:
        start, end = (dt.date(2024, 1, 9) if d == "2024-1-9 08:00" else dt.date.fromisoformat(d) if d and d != "soon" else None
                      for d in (start, end))
        title = (title or "").strip().upper()
        if title and start and end and start <= end:
            for n in range((end - start).days + 1):
                day = start + dt.timedelta(n)
                for i, counts in enumerate((True, day == start, day == end)):
                    count[title, day][i] += counts
    records = spark.createDataFrame(rows, "position string, start_date string, end_date string").repartition(3)
    assert bag(timelines.open_jobs_by_day(records).collect()) == bag((*k, *v) for k, v in count.items())
    assert timelines.open_jobs_by_day(records.where("false")).count() == 0


def test_csv_fields_may_hold_line_breaks(spark, scratch_dir):
    head = "file_name,position,classcode\n"
    with open(f"{scratch_dir}/a.csv", "w") as f:
        f.write(head + '"two\nlines","say ""hi""",1\nplain,"a,b",2\n')
    rows = ingest.read_csv_folder(spark, scratch_dir, quoted_line_breaks=True, landing_time=True)
    assert {(r["file_name"], r["position"], r["classcode"]) for r in rows.collect()} == {("two\nlines", 'say "hi"', "1"), ("plain", "a,b", "2")}
    assert rows.where("landed IS NULL").count() == 0


class Stopped(Exception):
    pass


def test_salaries_are_predicted_without_being_seen(spark):
    r = random.Random(4)
    pay = {"Cook": 40e3, "Data Engineer": 120e3, "Chief Data Engineer": 160e3, None: 90e3}
    rows = []
    for i in range(1200):
        title, years = r.choice(list(pay)), r.randrange(10)
        middle = pay[title] + 2e3 * years
        rows.append((i, title, f"experience with {r.choice(['sql', 'go'])}", f"{years} years", r.choice([None, "PhD"]), middle - 5e3,
                     None if i % 50 == 0 else middle + 5e3))
    rows.append((1200, "Never seen", None, None, None, 1.0, 3.0))
    schema = "posting_id bigint, position string, req string, experience_length string, education_length string, salary_start double, salary_end double"
    table = spark.createDataFrame(rows, schema).repartition(3)
    found = learning.cross_fitted_salaries(table).cache()
    assert found.count() == 1201 - 24 and found.where("predicted IS NULL OR isnan(predicted) OR fold != posting_id % 5").count() == 0
    errors = {e["fold"]: e["mean_absolute_error"] for e in learning.prediction_errors(found).collect()}
    assert set(errors) == {None, 0, 1, 2, 3, 4} and errors[None] < 10e3
    # Salaries of one fold don't reach its own predictions.
    other = table.withColumn("salary_start", F.when(F.col("posting_id") % 5 == 2, F.col("salary_start") * 3).otherwise(F.col("salary_start")))
    changed = learning.cross_fitted_salaries(other).select("posting_id", F.col("predicted").alias("again"))
    moved = {r["fold"]: r["moved"] for r in found.join(changed, "posting_id").groupBy("fold").agg(
        F.max(F.abs(F.col("predicted") - F.col("again"))).alias("moved")).collect()}
    assert moved[2] < 1e-3 < 100 < min(m for f, m in moved.items() if f != 2)
    assert learning.cross_fitted_salaries(table.where("posting_id = 7")).first()["predicted"] == 0
    assert learning.cross_fitted_salaries(table.where("false")).count() == 0


def test_families_are_told_from_duties(spark):
    r = random.Random(9)
    work = {"Data Engineer": "pipelines tables", "Sales Manager": "budgets people", "MANAGER of analysts": "charts reports"}
    rows = []
    for i in range(600):
        title = r.choice(list(work))
        rows.append((i, title, " ".join(r.choices([*work[title].split(), "work", "team"], k=8)), None if i % 3 else "any"))
    rows += [(600, "Cook", "food", None), (601, None, "x", "y"), (602, "Lead Engineer", None, None)]
    table = spark.createDataFrame(rows, "posting_id bigint, position string, duties string, req string")
    found = learning.cross_fitted_families(table).cache()
    accuracy = {a["family"]: a["accuracy"] for a in learning.family_accuracy(found).collect()}
    assert found.count() == 601 and set(accuracy) == {None, "engineer", "manager", "analyst"} and accuracy[None] > 0.9
    assert found.where("predicted IS NULL OR fold != posting_id % 5").count() == 0
    # Families of one fold don't reach its own predictions.
    other = table.withColumn("position", F.when(F.col("posting_id") % 5 == 1, F.lit("Designer")).otherwise(F.col("position")))
    again = learning.cross_fitted_families(other).where("fold = 1").select("posting_id", "predicted")
    assert again.join(found, ["posting_id", "predicted"]).count() == found.where("fold = 1").count()
    assert learning.cross_fitted_families(table.where("false")).count() == 0
