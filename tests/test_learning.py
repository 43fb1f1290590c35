"""Learned models on small posting tables the tests build, where the text
and salaries carry a known signal (all rows are made up for the tests)."""

import random

from hirelake.operators import learning
from hirelake.schemas import POSTING

WORDS = {
    "ENGINEER": "pipelines kafka spark deploy services latency",
    "ANALYST": "dashboards excel reporting forecasts variance budget",
    "DESIGNER": "figma prototypes typography layouts branding sketches",
}


def postings(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(POSTING.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in POSTING.fieldNames()))
    return spark.createDataFrame(full, POSTING)


def test_salary_model_beats_the_mean_when_title_sets_pay(spark):
    rng = random.Random(1)
    pay = {"Data Engineer": 150000, "Risk Analyst": 90000, "Web Designer": 60000}
    rows = []
    for i in range(600):
        title = rng.choice(sorted(pay))
        mid = pay[title] + rng.randint(-5000, 5000)
        salaried = i % 10 != 0
        rows.append({"position": title, "req": "5+ years of experience with python, sql",
                     "experience_length": "5 years", "education_length": "Bachelor's degree",
                     "salary_start": float(mid - 10000) if salaried else None,
                     "salary_end": float(mid + 10000) if salaried else None})
    filled, rmse, baseline = learning.salary_prediction(postings(spark, rows))
    assert rmse < baseline / 3
    out = filled.collect()
    assert len(out) == 600 and all(r["midpoint"] is not None for r in out)
    guessed = [r for r in out if r["predicted"]]
    assert len(guessed) == 60
    assert all(abs(r["midpoint"] - pay[r["position"]]) < 15000 for r in guessed)


def test_family_classifier_learns_from_text(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        family = rng.choice(sorted(WORDS))
        title = {"ENGINEER": "Platform Engineer", "ANALYST": "Budget Analyst", "DESIGNER": "Brand Designer"}[family]
        words = WORDS[family].split()
        duties = " ".join(rng.choice(words) for _ in range(12))
        rows.append({"position": title if i % 5 else None, "duties": duties, "req": None})
    found, accuracy = learning.position_family_classifier(postings(spark, rows))
    assert accuracy > 0.9
    got = found.collect()
    assert len(got) == 120
    right = sum(1 for r in got if set(r["duties"].split()) <= set(WORDS[r["family"]].split()))
    assert right / len(got) > 0.9
