"""Rule-by-rule cases for the posting field extractors, including the quirks
of each rule (labels inside words, empty sections, case-sensitive labels)."""

import datetime as dt
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelake.functions import fields as fx
from section_scanner import LABELLED, section

D = dt.date

CASES = [
    (fx.file_name, "File Name: a.b.PDF v2", "a.b"),
    (fx.file_name, "File Name: scan.tiff", "scan.tiff"),
    (fx.file_name, "Senior Analyst\nClass Code: 007", "senior_analyst_007"),
    (fx.file_name, "Cook - Entry Level", "cook_level_unknown"),
    (fx.file_name, "Java Middleware Lead", "java_dleware_lead_unknown"),
    (fx.file_name, "", "_unknown"),
    (fx.position, "Role: C++ / .NET Developer", "C  NET Developer"),
    (fx.position, "Composition: oil", "oil"),
    (fx.position, "Acme Corp\nData Engineering team", "Acme Corp Data Engineer"),
    (fx.position, "2024\nSales Director (EMEA)", "Sales Director EMEA"),
    (fx.position, "Barista!", "Barista!"),
    (fx.position, "İAB Data Scientist", "İAB Data Scientist"),
    (fx.position, "\u212aey Account Manager", "\u212aey Account Manager"),
    (fx.position, "", ""),
    (fx.class_code, "classcode:\n0042x", "0042"),
    (fx.class_code, "Job ID: 1234", None),
    (fx.start_date, "start date: march  5, 2021", D(2021, 3, 5)),
    (fx.start_date, "Posted: 01/02/2021\nStart Date: 03/04/2021", D(2021, 3, 4)),
    (fx.start_date, "Start Date: Mar 5, 2021\nPosted: 01/02/2021", D(2021, 1, 2)),
    (fx.start_date, "Start Date: 02/30/2021", None),
    (fx.start_date, "posted: 01/02/2021", None),
    (fx.start_date, "Start Date: 01/02/0000", None),
    (fx.requirements, "Requirements: SQL\nBenefits", ": SQL"),
    (fx.requirements, "Requirements\nBenefits\nREQUIRED QUALIFICATIONS: x", ""),
    (fx.requirements, "REQUIRED QUALIFICATIONS: a preferred b\nTECHNICAL", "a preferred b"),
    (fx.benefits, "Benefits&Perks\nFree application hosting", "Free"),
    (fx.benefits, "Benefits: gym", None),
    (fx.duties, "Key Responsibilities\nGather requirements daily", "Gather"),
    (fx.selection, "Selection Process\n" + "x" * 600, "x" * 500),
    (fx.experience, "3-5 years of sales experience", "5 years"),
    (fx.experience, "1 year of experience", "1 years"),
    (fx.experience, "5 years experience", None),
    (fx.experience, "5 years of\nexperience", None),
    (fx.education, "BACHELOR'S degree or PhD degree", "BACHELOR'S degree"),
    (fx.education, "Master’s degree", None),
    (fx.location, "Email: a@example.com\nApplication Location:\nRemote", "Remote"),
    (fx.location, "email: a@example.com", None),
    (fx.text_or_empty, None, ""),
    (fx.loose_heading, "Hi\nData Engineer (II)", "DATA ENGINEER II"),
    (fx.loose_heading, "Hi", "UNKNOWN_PDF"),
    (fx.loose_position, "Data Engineer II Job 7", "Data Engineer II"),
    (fx.loose_position, "QA Analyst", "Position Not Found"),
    (fx.loose_class_code, "Job ID: 12", "12"),
    (fx.loose_class_code, "code #1234567", "123456"),
    (fx.loose_class_code, "code 123", "0000"),
]

SALARY_CASES = [
    ("Salary Range: 90,000-120,000.75", (90000.0, 120000.0)),
    ("Salary Range: $90,000.50 - $120,000", (None, None)),
    ("Salary Range: $90 - $120k", (90.0, 120.0)),
    ("Salary Range: 1 – 2", (None, None)),
    ("Salary Range: , - 5", (None, 5.0)),
]


def test_rule_cases(spark):
    df = spark.createDataFrame([(i, c[1]) for i, c in enumerate(CASES)], "i int, t string")
    cols = [fn(F.col("t")).cast("string").alias(f"c{i}") for i, (fn, _, _) in enumerate(CASES)]
    rows = {r["i"]: r for r in df.select("i", *cols).collect()}
    for i, (fn, text, expected) in enumerate(CASES):
        got = rows[i][f"c{i}"]
        want = None if expected is None else str(expected)
        assert got == want, (fn.__name__, text, got, want)


def test_salary_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in SALARY_CASES], "t string")
    got = [tuple(r) for r in df.select(fx.salary(F.col("t")).alias("s")).select("s.*").collect()]
    assert got == [e for _, e in SALARY_CASES]


def test_null_text_gives_null_fields(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = df.select(*[fn(F.col("t")).alias(n) for n, fn in fx.FIELDS.items() if n != "salary"]).first()
    assert all(v is None for v in row)


# Fragments that trigger the rules, mixed with noise, whitespace oddities and
# non-ASCII text; every generated document is made up for the test.
FRAGMENTS = ["Position: ", "Role:", "Job Title:\n", "Class Code: ", "Classcode:", "0417", "12",
             "Salary Range: ", "$90,000", " - ", "120,000", "Start Date: ", "March 5, 2021", "02/30/2021",
             "12/31/2024", "Posted: ", "Requirements", "Benefits & Perks", "Key Responsibilities",
             "Selection Process", "Application Location:", "Email: ", "REQUIRED QUALIFICATIONS:",
             "BENEFITS:", "COMPANY", "PREFERRED", "ESSENTIAL DUTIES AND RESPONSIBILITIES:", "REQUIRED",
             "APPLICATION INSTRUCTIONS:", "CONTACT", "5+ years of Python experience", "Bachelor's degree",
             "Data Engineer", "Senior Level", " - Lead", "File Name: ", "x.pdf", "\n", "\r\n", "  ", "\t",
             " ", " ", "\x1c", "﻿", "Zürich", "Ingénieur", "é", "é", "٣", "²", "&", "(",
             "ſ", "K", "İ", "managers", "Scientist", ",", ".", ":", "-"]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=0, max_size=30), min_size=300, max_size=300))
def test_sections_match_a_scan_by_position(spark, docs):
    texts = ["".join(d) for d in docs]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    from hirelake.operators.extract import posting_columns
    for r in df.select("i", *posting_columns(F.col("t"))).select("i", *LABELLED).collect():
        for name in LABELLED:
            assert r[name] == section(texts[r["i"]], name), (name, repr(texts[r["i"]]))


def test_long_text_without_a_title_takes_linear_time(spark):
    lines = ["plain words without any such noun"] * 30_000  # 1 MB
    rows = [(1, "\n".join(lines)), (2, "\n".join([*lines, "Data Engineer II"])),
            (3, "\n".join([*lines, "1. Risk Analyst", "Pay Clerk", "- ", "Web Designer, Key Manager"]))]
    df = spark.createDataFrame(rows, "id int, text string").repartition(1).cache()
    df.count()
    started = time.monotonic()
    found = {r["id"]: r["p"] for r in df.select("id", fx.position(F.col("text")).alias("p")).collect()}
    assert time.monotonic() - started < 10  # rescanning from every line takes minutes
    assert found[1] == "plain words without any such noun"
    assert found[2].endswith("noun Data Engineer") and len(found[2]) > 900_000
    assert found[3] == "Pay Clerk - Web Designer"
