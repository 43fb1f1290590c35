"""Pay effects and the fields of JSON records against plain versions, on small
tables made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from hirelake.operators import json_fields, learning
from hirelake.schemas import POSTING, POSTING_COLUMNS

TITLES = ["Data  Engineer", "data engineer ", "Risk Analyst", "", None, "Web Designer"]
SKILLS = ["sql", "Python", "sql, go and rust", "go"]


def pay_rows(n):
    r = random.Random(5)
    for i in range(n):
        row = dict.fromkeys(POSTING_COLUMNS)
        low = r.choice([30.0, 60_000.0, 90_000.0, None, -5.0, 0.0]) if i % 3 else 70_000.0 + i
        row |= {"position": r.choice(TITLES), "experience_length": r.choice(["5 years", " 5  YEARS", None]),
                "education_length": r.choice(["PhD", None]), "salary_start": low, "salary_end": low and low * 1.2,
                "req": r.choice([None, "none", *[f"3 years of experience with {s}" for s in SKILLS]])}
        yield row
    yield row | {"salary_start": math.nan, "salary_end": 5.0}
    yield row | {"salary_start": math.inf, "salary_end": 5.0}


def expected_ratios(rows):
    """Ridge regression by its normal equations; the base has no penalty."""
    columns, held, pay = {}, [], []
    for row in rows:
        middle = (row["salary_start"] + row["salary_end"]) / 2 if row["salary_start"] is not None else 0
        middle = middle * 2080 if middle < 1000 else middle
        if not 0 < middle < math.inf:
            continue
        traits = {(k, " ".join(row[k].split()).upper()) for k in ("position", "experience_length", "education_length") if row[k]}
        if "with " in (row["req"] or ""):
            traits |= {("skill", s.lower()) for s in row["req"].split("with ")[1].replace(" and ", ",").replace(", ", ",").split(",")}
        held.append([columns.setdefault(t, len(columns)) for t in traits if t[1]])
        pay.append(math.log(middle))
    x = np.ones((len(held), len(columns) + 1))
    x[:, :-1] = 0
    for i, own in enumerate(held):
        x[i, own] = 1
    penalty = np.diag([1.0] * len(columns) + [0.0])
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ np.array(pay))
    return {t: (int(x[:, i].sum()), math.exp(effects[i])) for t, i in columns.items()}


@pytest.mark.parametrize("one_pass_columns", [4096, 1])
def test_pay_effects_equal_ridge_regression(spark, monkeypatch, one_pass_columns):
    monkeypatch.setattr(learning, "_ONE_PASS_COLUMNS", one_pass_columns)
    rows = list(pay_rows(150))
    df = spark.createDataFrame([tuple(r[c] for c in POSTING_COLUMNS) for r in rows], POSTING)
    found = {(r["kind"], r["trait"]): (r["postings"], r["pay_ratio"]) for r in learning.pay_effects(df).collect()}
    expected = expected_ratios(rows)
    assert found.keys() == expected.keys()
    for trait, (postings, ratio) in expected.items():
        assert found[trait] == (postings, pytest.approx(ratio, abs=1e-6))


def test_pay_effects_without_pay(spark):
    assert learning.pay_effects(spark.createDataFrame([], POSTING)).collect() == []
    same = dict.fromkeys(POSTING_COLUMNS) | {"position": "Clerk", "salary_start": 5e4, "salary_end": 5e4}
    df = spark.createDataFrame([tuple(same.values())] * 3, POSTING)
    assert [tuple(r) for r in learning.pay_effects(df).collect()] == [("position", "CLERK", 3, 1.0)]


def test_fields_of_json_records(spark):
    first, last = dt.datetime(2024, 1, 1), dt.datetime(2024, 5, 1)
    bodies = [('{"position": "a", "Position": 1, "x": {"y": [1, {"z": null}], "t": true}}', last),
              ('[{"position": "b"}, {"position": 1.0}, 5, [{"deep": 1}], {"position": "c"}]', first),
              ('{"position": 1e3}\r\nno json\r\n{"position": "d"}\n"text"', last),
              ("", first), (None, first), ("null", first), ("{}", first), ("[ ]", first), ('{"cut": ', first), ('{"n": NaN}', first),
              ("[" * 100_000, first), ('{"lone \\ud800": 12345678901234567890}', first)]
    df = spark.createDataFrame(bodies, "body string, modification_time timestamp")
    found = {(r["field"], r["type"]): tuple(r)[2:] for r in json_fields.discover_fields(df).collect()}
    once = (1, 1, last, last, False)
    assert found == {
        ("position", "string"): (4, 3, first, last, True), ("position", "decimal"): (2, 2, first, last, True),
        ("Position", "integer"): once, ("x", "object"): once, ("x.y", "array"): once, ("x.y[]", "integer"): once,
        ("x.y[]", "object"): once, ("x.y[].z", "null"): once, ("x.t", "boolean"): once,
        ("lone ?", "integer"): (1, 1, first, first, False)}
    assert json_fields.discover_fields(df.where("false")).count() == 0
