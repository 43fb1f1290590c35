"""Reports on small hand-built posting tables, checked by brute force."""

import datetime as dt
import itertools
import random

import numpy as np

from hirelake.operators import analytics as an
from hirelake.operators import clusters, skills
from hirelake.operators.ranking import dense_rank_by
from hirelake.schemas import POSTING


def postings(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(POSTING.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in POSTING.fieldNames()))
    return spark.createDataFrame(full, POSTING)


def test_dense_rank_matches_sorting(spark):
    rng = random.Random(3)
    values = [float(rng.randint(0, 40)) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").repartition(7)
    got = {r["i"]: r["rank"] for r in dense_rank_by(df, "v").collect()}
    order = sorted(set(values), reverse=True)
    assert all(got[i] == order.index(v) + 1 for i, v in enumerate(values))


def test_job_board_prefers_greatest_row_and_skips_null_codes(spark):
    d = dt.date(2024, 1, 1)
    df = postings(spark, [
        {"classcode": "1", "start_date": d, "file_name": "a"},
        {"classcode": "1", "start_date": d, "file_name": None},
        {"classcode": "1", "start_date": None, "file_name": "z"},
        {"classcode": "1", "start_date": d, "file_name": "a"},
        {"classcode": "", "file_name": "e"},
        {"classcode": None, "file_name": "n", "start_date": d},
    ])
    got = {r["classcode"]: r["file_name"] for r in an.job_board(df).collect()}
    assert got == {"1": "a", "": "e"}
    assert an.job_board(df).count() == 2


def test_title_clusters_match_union_find(spark):
    rng = random.Random(5)
    titles = [f"title {i}" for i in range(40)]
    rows = [{"position": rng.choice(titles), "classcode": rng.choice(["", None] + [str(c) for c in range(25)])}
            for _ in range(120)]
    rows.append({"position": "  Lonely   Title ", "classcode": None})
    got = {r["position"]: (r["cluster"], r["cluster_size"])
           for r in clusters.title_code_clusters(postings(spark, rows)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_code = {}
    for r in rows:
        pos = " ".join(r["position"].split()).upper()
        find(pos)
        if r["classcode"]:
            by_code.setdefault(r["classcode"], []).append(pos)
    for members in by_code.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for p in parent:
        comps.setdefault(find(p), []).append(p)
    want = {p: (min(c), len(c)) for c in comps.values() for p in c}
    assert got == want


def _kmeans_1d(xs, k=5):
    xs = np.array(sorted(xs))
    centres = [float(np.quantile(xs, p, method="linear")) for p in (0.1, 0.3, 0.5, 0.7, 0.9)]
    prev = None
    while True:
        order = sorted(range(k), key=lambda j: (centres[j], j))
        assign = []
        for x in xs:
            d = [abs(x - centres[j]) for j in range(k)]
            best = min(d)
            assign.append(next(j for j in order if d[j] == best))
        if prev is not None and assign == prev:
            break
        prev = assign
        centres = [float(np.mean([x for x, a in zip(xs, assign) if a == j])) if j in assign else centres[j]
                   for j in range(k)]
    bands = sorted((centres[j], [x for x, a in zip(xs, assign) if a == j]) for j in range(k))
    return [(c, len(m), min(m) if m else None, max(m) if m else None) for c, m in bands]


def test_kmeans_bands_match_plain_lloyd(spark):
    rng = random.Random(11)
    rows = [{"salary_start": float(rng.choice([40, 55, 90, 140, 200]) * 1000 + rng.randint(0, 9000)),
             "salary_end": float(rng.randint(150, 260) * 1000)} for _ in range(300)]
    rows += [{"salary_start": None, "salary_end": 5.0}]
    got = [tuple(r)[1:] for r in clusters.salary_kmeans_bands(postings(spark, rows)).orderBy("band").collect()]
    mids = [(r["salary_start"] + r["salary_end"]) / 2 for r in rows if r["salary_start"] is not None]
    want = _kmeans_1d(mids)
    assert len(got) == 5
    for g, w in zip(got, want):
        assert abs(g[0] - w[0]) < 1e-6 and g[1:] == w[1:]


def test_skill_lists_and_pairs(spark):
    reqs = ["Degree\n4+ years of experience with Python, SQL and spark\nmore",
            "EXPERIENCE WITH  python ,, Docker and  and java",
            None, "no phrase here", "experience with sql and sql"]
    df = postings(spark, [{"req": r} for r in reqs])
    got = [sorted(r[0]) if r[0] is not None else None for r in df.select(skills.skills(df.req)).collect()]
    assert got == [["python", "spark", "sql"], ["docker", "java", "python"], None, None, ["sql"]]
    pairs = {(r[0], r[1]): r[2] for r in skills.skill_pair_cooccurrence(df).collect()}
    want = {}
    for s in got:
        for a, b in itertools.combinations(sorted(s or []), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert pairs == want


def test_top_skills_report_frequent_ones(spark):
    reqs = ["experience with python"] * 60 + ["experience with rare"] * 1 + [None] * 39
    df = postings(spark, [{"req": r} for r in reqs])
    got = {r["skill"]: r["postings"] for r in skills.top_skills(df, support=0.05).collect()}
    assert got == {"python": 60}


def test_approx_quantiles_within_rank_error(spark):
    rng = random.Random(2)
    rows = [{"position": "Data Engineer", "salary_start": float(v), "salary_end": float(v)}
            for v in (rng.randint(1, 10**6) for _ in range(2000))]
    out = an.approx_salary_quantiles(postings(spark, rows)).first()
    values = sorted(r["salary_start"] for r in rows)
    n = len(values)
    for p, got in ((0.1, out["p10"]), (0.5, out["p50"]), (0.9, out["p90"])):
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(r - int(np.ceil(p * n))) for r in ranks) <= 0.01 * n + 1


def test_title_clusters_follow_long_chains(spark):
    # Titles t00..t39 chained through codes shared by neighbours only.
    rows = []
    for i in range(40):
        rows.append({"position": f"t{i:02d}", "classcode": f"c{i}"})
        rows.append({"position": f"t{i + 1:02d}", "classcode": f"c{i}"})
    got = {tuple(r)[1:] for r in clusters.title_code_clusters(postings(spark, rows)).collect()}
    assert got == {("T00", 41)}


def test_grouped_quantiles_of_a_hot_group(spark):
    import random

    import numpy as np

    from hirelake.operators.ranking import grouped_quantiles

    r = random.Random(8)
    rows = [(r.choice(["hot", "hot", "hot", "cold", None]), r.choice([None, r.randrange(1000) / 4, 7.5])) for _ in range(3000)]
    rows.append(("single", 3.0))
    df = spark.createDataFrame(rows, "title string, pay double").repartition(5)
    got = {x["title"]: x for x in grouped_quantiles(df, "title", "pay", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    assert set(got) == {"hot", "cold", "single", None}
    for title, x in got.items():
        pay = [p for t, p in rows if t == title and p is not None]
        assert (x["n"], x["least"], x["greatest"]) == (len(pay), min(pay), max(pay))
        assert np.allclose(x["quantiles"], np.quantile(pay, [0.0, 0.25, 0.5, 0.9, 1.0]))
    assert grouped_quantiles(df.where("false"), "title", "pay", [0.5]).count() == 0
