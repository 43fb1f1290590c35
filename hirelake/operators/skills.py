"""Skill demand read from the requirements text of postings.

A posting's skills are the comma- or `` and ``-separated items after the first
``experience with`` in its requirements, up to the line end, trimmed,
lower-cased and distinct per posting.  Skills are exploded to one row per
(posting, skill) and counted with map-side partial aggregation, so a skill
asked for by a third of all postings costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import capture, rx, strip
from hirelake.operators.analytics import midpoint, month_of


def skills(req: Column) -> Column:
    """Distinct skill names named in a requirements text (NULL when none)."""
    tail = capture(req, rx("experience with([^\\n]*)", "i"))
    items = F.transform(F.split(tail, ",| and ", -1), lambda s: F.lower(strip(s)))
    return F.array_distinct(F.filter(items, lambda s: s != ""))


def posting_skills(postings: DataFrame, *keep: str) -> DataFrame:
    """One row per (posting, skill): ``keep`` columns and ``skill``."""
    return postings.select(*keep, F.explode(skills(F.col("req"))).alias("skill"))


def skill_demand_by_month(postings: DataFrame) -> DataFrame:
    """Postings asking for each skill, per month of start_date."""
    rows = postings.select(month_of().alias("month"), "req").where(F.col("month").isNotNull())
    return (posting_skills(rows, "month").groupBy("skill", "month")
            .agg(F.count(F.lit(1)).alias("postings")))


def skill_pair_cooccurrence(postings: DataFrame) -> DataFrame:
    """How often two different skills are asked for in the same posting.
    Pairs come from each posting's own (short) skill list, never from a join.
    The sorted skill list is computed once per row in its own projection, so
    the pair-building lambdas reuse it instead of re-parsing the text."""
    lists = postings.select(F.array_sort(skills(F.col("req"))).alias("_s"))
    s = F.col("_s")

    def later_pairs(a, i):
        return F.transform(F.slice(s, i + 2, F.size(s)),
                           lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))

    pairs = F.flatten(F.transform(s, later_pairs))
    return (lists.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.skill_a").alias("skill_a"), F.col("p.skill_b").alias("skill_b"))
            .agg(F.count(F.lit(1)).alias("postings")))


def salary_premium_by_skill(postings: DataFrame) -> DataFrame:
    """Mean midpoint of postings asking for each skill, and its difference
    from the mean over all postings with a salary."""
    with_mid = postings.select("req", midpoint().alias("mid"))
    per_skill = (posting_skills(with_mid, "mid").groupBy("skill")
                 .agg(F.count(F.lit(1)).alias("postings"), F.count("mid").alias("with_salary"),
                      F.avg("mid").alias("mean_midpoint")))
    overall = with_mid.agg(F.avg("mid")).first()[0]
    return per_skill.select("skill", "postings", "with_salary", "mean_midpoint",
                            (F.col("mean_midpoint") - F.lit(overall).cast("double")).alias("premium"))


def normalize_supply(supply: DataFrame) -> DataFrame:
    """Merge supply rows by trimmed, lower-cased skill; NULL counts stay NULL
    unless another row of the skill has one."""
    return (supply.select(F.lower(strip(F.col("skill"))).alias("skill"), "candidates")
            .groupBy("skill").agg(F.sum("candidates").alias("candidates")))


def skills_gap(postings: DataFrame, supply: DataFrame) -> DataFrame:
    """Per supplied skill: candidates, postings asking for it, and the gap."""
    demand = posting_skills(postings).groupBy("skill").agg(F.count(F.lit(1)).alias("postings"))
    return (normalize_supply(supply).join(demand, "skill", "left")
            .select("skill", "candidates",
                    F.coalesce(F.col("postings"), F.lit(0)).alias("postings"),
                    (F.coalesce(F.col("postings"), F.lit(0)) - F.col("candidates")).alias("gap")))


def top_skills(postings: DataFrame, support: float = 0.0075) -> DataFrame:
    """Skills asked for by at least ``support`` of all posting rows.

    Counting is one scan with map-side partial aggregation: each task keeps one
    counter per distinct skill it sees, so memory follows the skill vocabulary,
    not the table size.  Counts are exact, which is within any stated error
    bound; ``support`` sits between the must-report and must-not-report shares.
    """
    n_rows = postings.count()
    counts = posting_skills(postings).groupBy("skill").agg(F.count(F.lit(1)).alias("postings"))
    return counts.where(F.col("postings") >= F.lit(support * n_rows))
