"""Similar postings against the true best ones, found by comparing all pairs."""

import math
from collections import Counter

import regex
from hirelake.plans.reports import similar_postings as stored_similar_postings

ROW = "posting_id long, position string, req string, duties string"


def likeness_of(rows):
    words = {i: {w.lower() for c in texts if c for w in regex.findall(r"[\p{L}\p{Nd}]+", c)} for i, *texts in rows}
    holding = Counter(w for ws in words.values() for w in ws)
    weight = {w: math.log(len(rows) / n) for w, n in holding.items()}
    total = {i: sum(weight[w] for w in ws) for i, ws in words.items()}

    def likeness(a, b):
        both = sum(weight[w] for w in words[a] & words[b])
        either = total[a] + total[b] - both
        return both / either if either > 1e-12 else 0.0

    return likeness


def check(found, rows, least):
    likeness, ids = likeness_of(rows), [r[0] for r in rows]
    by_id = {}
    for i, rank, other, value in found:
        assert i != other and 0 < value and abs(value - likeness(i, other)) < 1e-9
        by_id.setdefault(i, []).append((rank, other, value))
    for pairs in by_id.values():
        pairs.sort()
        assert [p[0] for p in pairs] == list(range(1, len(pairs) + 1)) and len(pairs) <= 5
        assert len({p[1] for p in pairs}) == len(pairs)
        assert [p[2] for p in pairs] == sorted((p[2] for p in pairs), reverse=True)
    best = sum(sum(sorted((likeness(a, b) for b in ids if b != a), reverse=True)[:5]) for a in ids)
    assert sum(r[3] for r in found) >= least * best


def test_stored_postings(spark, small_tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_tables}/board_postings.parquet")
            .select("posting_id", "position", "req", "duties").collect()]
    check([tuple(r) for r in stored_similar_postings(spark, small_tables).collect()], rows, 0.9)
