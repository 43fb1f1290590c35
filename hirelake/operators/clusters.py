"""Iterative jobs over the posting table: title clusters and pay bands."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.analytics import midpoint, title_key
from hirelake.plans.session import checkpoint_root


def title_code_clusters(postings: DataFrame) -> DataFrame:
    """Connected components of normalised titles linked by shared class codes.

    Minimum-label propagation over the bipartite title-code graph: every round
    gives each code the smallest label of its titles, then each title the
    smallest label of its codes, with partial aggregation on both hops (a code
    shared by a third of all rows is combined map-side), and then replaces
    each title's label by its label's label (pointer jumping), so long chains
    collapse in few rounds.  Rounds repeat until
    no label changes; each round's labels are checkpointed to the shared
    checkpoint folder so lineage stays one round deep.  The cluster name is the
    smallest title of the component.
    """
    spark = postings.sparkSession
    checkpoint_root(spark)
    rows = postings.select(title_key().alias("pos"), F.col("classcode")).where(F.col("pos").isNotNull())
    links = (rows.where(F.col("classcode").isNotNull() & (F.col("classcode") != ""))
             .distinct().checkpoint())
    labels = rows.select("pos").distinct().select("pos", F.col("pos").alias("label")).checkpoint()
    while True:
        code_label = links.join(labels, "pos").groupBy("classcode").agg(F.min("label").alias("cl"))
        offer = links.join(code_label, "classcode").groupBy("pos").agg(F.min("cl").alias("offer"))
        hop = (labels.join(offer, "pos", "left")
               .select("pos", "label", F.least("label", F.coalesce("offer", "label")).alias("hop")))
        # Pointer jumping: a title's label may itself carry a smaller label.
        jump = hop.select(F.col("pos").alias("hop"), F.col("hop").alias("jump"))
        step = (hop.join(jump, "hop", "left")
                .select("pos", F.least("hop", F.coalesce("jump", "hop")).alias("new"), "label")
                .select("pos", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("changed"))
                .checkpoint())
        labels = step.select("pos", "label")
        if step.where("changed").limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("pos").alias("position"),
                                              F.col("label").alias("cluster"), "cluster_size")


def _nearest(x: Column, centres: list[float]) -> Column:
    """1-based index of the nearest centre; ties go to the lower centre."""
    order = sorted(range(len(centres)), key=lambda j: (centres[j], j))
    dists = [F.abs(x - F.lit(centres[j])) for j in range(len(centres))]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    return F.coalesce(*[F.when(dists[j] == best, F.lit(j + 1)) for j in order])


def salary_kmeans_bands(postings: DataFrame, k: int = 5) -> DataFrame:
    """One-dimensional k-means of salary midpoints (Lloyd's algorithm).

    Start centres are the exact 10th, 30th, ... percentiles.  Midpoints are
    first reduced to ``(value, rows)`` pairs, since postings repeat a limited
    set of salary figures; each round is then one distributed aggregation
    over those pairs (one global aggregate with a conditional sum per band)
    that assigns every value to its nearest centre and returns, per band, the
    weighted sum, row count and range, plus how many rows changed band since
    the last round.  Only that one row reaches the driver.  Rounds stop when
    no row changes band.  Bands are numbered by increasing centre.
    """
    empty = "band int, centre double, postings bigint, min_midpoint double, max_midpoint double"
    values = (postings.select(midpoint().alias("m")).where(F.col("m").isNotNull())
              .groupBy("m").agg(F.count(F.lit(1)).alias("n")))
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        probs = [(2 * i + 1) / (2 * k) for i in range(k)]
        start = values.agg(F.percentile("m", probs, F.col("n"))).first()[0]
        if start is None:
            return postings.sparkSession.createDataFrame([], empty)
        centres = [float(c) for c in start]
        previous = None
        while True:
            band = _nearest(F.col("m"), centres)
            changed = F.lit(0) if previous is None else (band != _nearest(F.col("m"), previous)).cast("long")
            per_band = []
            for j in range(1, k + 1):
                mine = band == j
                per_band += [F.sum(F.when(mine, F.col("m") * F.col("n"))).alias(f"s{j}"),
                             F.sum(F.when(mine, F.col("n"))).alias(f"n{j}"),
                             F.min(F.when(mine, F.col("m"))).alias(f"lo{j}"),
                             F.max(F.when(mine, F.col("m"))).alias(f"hi{j}")]
            r = values.agg(*per_band, F.sum(changed * F.col("n")).alias("moved")).first()
            stats = {j: {"s": r[f"s{j}"], "n": r[f"n{j}"], "lo": r[f"lo{j}"], "hi": r[f"hi{j}"]}
                     for j in range(1, k + 1) if r[f"n{j}"]}
            if previous is not None and r["moved"] == 0:
                break
            previous = centres
            centres = [stats[j + 1]["s"] / stats[j + 1]["n"] if j + 1 in stats else centres[j]
                       for j in range(k)]
        rows = []
        for j in range(k):
            r = stats.get(j + 1)
            rows.append((centres[j], r["n"] if r else 0, r["lo"] if r else None, r["hi"] if r else None))
        rows.sort(key=lambda t: t[0])
        return postings.sparkSession.createDataFrame([(i + 1, *t) for i, t in enumerate(rows)], empty)
    finally:
        values.unpersist()
