"""A posting table that follows landing folders whose files are added,
corrected and deleted.  All files are made up for the tests."""

import collections
import os

import pytest

from hirelake.operators import analytics
from hirelake.schemas import POSTING, POSTING_COLUMNS


def put(folder, name, text, time):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(f"{folder}/{name}", (time, time))


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_fill_rates_beside_a_synced_table(spark):
    rates = analytics.field_fill_rates(spark.createDataFrame([("a.txt", " ", *[None] * 11)], POSTING)).collect()
    assert [r["column_name"] for r in rates] == POSTING_COLUMNS
    assert [(r["non_null"], r["filled"]) for r in rates] == [(1, 1), (1, 0), *[(0, 0)] * 11]
