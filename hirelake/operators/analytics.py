"""Reports over the posting table.

Every report is a ``DataFrame -> DataFrame`` over posting rows (repeated rows
count).  They are written for a table that is large and skewed: one title or
class code may hold a third of all rows.  Grouping therefore always uses
aggregates that combine map-side before the shuffle (counts, sums, min/max,
struct max, percentile buffers keyed by value), windows only run over
already-aggregated rows, and whole-table ordering uses the range-partitioned
helpers in :mod:`hirelake.operators.ranking`.  Rows without a title are
grouped and their group dropped after aggregation (:func:`titled`), so the
title normalisation runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.fields import text_or_empty
from hirelake.functions.text import normalize_title, rx, strip
from hirelake.operators.ranking import dense_rank_by, grouped_quantiles
from hirelake.schemas import POSTING, POSTING_COLUMNS


def midpoint() -> Column:
    """Mean of the two salary bounds when both are present, else NULL."""
    return F.when(F.col("salary_start").isNotNull() & F.col("salary_end").isNotNull(),
                  (F.col("salary_start") + F.col("salary_end")) / 2)


def title_key(col: str = "position") -> Column:
    return normalize_title(F.col(col))


def month_of(col: str = "start_date") -> Column:
    return F.trunc(F.col(col), "month")


def titled(groups: DataFrame, count_col: str) -> DataFrame:
    """Drop the group of rows without a title from per-title aggregates.  The
    predicate also reads the aggregate column: a filter on the grouping key
    alone is pushed below the aggregation and under the projection, where it
    would evaluate the title normalisation a second time for every row."""
    return groups.where(F.when(F.col(count_col) > 0, F.col("position")).isNotNull())


def market_summary(postings: DataFrame) -> DataFrame:
    """Postings and mean salary midpoint by degree and years of experience,
    with a subtotal per degree (grouping_level 1) and a grand total (3)."""
    return (postings.select("education_length", "experience_length", midpoint().alias("mid"))
            .rollup("education_length", "experience_length")
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 F.count(F.lit(1)).alias("postings"),
                 F.count("mid").alias("with_salary"),
                 F.avg("mid").alias("mean_midpoint")))


def education_experience_cube(postings: DataFrame) -> DataFrame:
    """Like :func:`market_summary`, plus a subtotal per experience value
    (grouping_level 2)."""
    return (postings.select("education_length", "experience_length", midpoint().alias("mid"))
            .cube("education_length", "experience_length")
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 F.count(F.lit(1)).alias("postings"),
                 F.avg("mid").alias("mean_midpoint")))


def hiring_trends(postings: DataFrame) -> DataFrame:
    """Postings per normalised title and month, and the change from that
    title's previous month with postings."""
    monthly = (postings.select(title_key().alias("position"), month_of().alias("month"))
               .where(F.col("month").isNotNull())
               .groupBy("position", "month").agg(F.count(F.lit(1)).alias("postings"))
               .transform(lambda g: titled(g, "postings")))
    w = Window.partitionBy("position").orderBy("month")
    return monthly.select(
        "position", "month", "postings",
        F.lag("month").over(w).alias("prev_month"),
        (F.col("postings") - F.lag("postings").over(w)).alias("change"),
    )


def salary_benchmark(postings: DataFrame) -> DataFrame:
    """Count, min, exact median and max salary midpoint per normalised title,
    with the dense rank of the median (1 = highest)."""
    stats = (grouped_quantiles(postings.select(title_key().alias("position"), midpoint().alias("mid")), "position", "mid", [0.5])
             .transform(lambda g: titled(g, "n"))
             .select("position", F.col("n").alias("postings"), F.col("least").alias("min_midpoint"),
                     F.col("quantiles")[0].alias("median_midpoint"), F.col("greatest").alias("max_midpoint")))
    # The ranking reads the per-title table three times, so it is written once.
    stats = stats.checkpoint()
    return dense_rank_by(stats, "median_midpoint", descending=True, name="rank").select(
        "position", "postings", "min_midpoint", "median_midpoint", "max_midpoint", "rank")


def greatest_posting(postings: DataFrame, key: str = "classcode") -> DataFrame:
    """The greatest posting per key by start_date, then the other columns in
    posting order (NULL lowest).  NULL keys are left out."""
    order = ["start_date"] + [c for c in POSTING_COLUMNS if c not in ("start_date", key)]
    best = (postings.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max(F.struct(*order)).alias("_best")))
    return best.select(*[F.col(key) if c == key else F.col("_best")[c].alias(c) for c in POSTING_COLUMNS])


def job_board(postings: DataFrame, key: str = "classcode") -> DataFrame:
    """Latest posting per key; see :func:`greatest_posting` for ties.  Only keys
    and dates of all rows are compared; whole rows only among those of the
    latest date."""
    latest = (postings.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
              .agg(F.max("start_date").alias("_latest")))
    newest = postings.join(latest, (F.col(key) == F.col("_key")) & F.col("start_date").eqNullSafe(F.col("_latest")), "left_semi")
    return greatest_posting(newest, key)


def top_positions(postings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most posted normalised titles; ties by title (code point)."""
    counts = (postings.select(title_key().alias("position"))
              .groupBy("position").agg(F.count(F.lit(1)).alias("postings"))
              .transform(lambda g: titled(g, "postings")))
    top = counts.orderBy(F.col("postings").desc(), F.col("position").asc()).limit(n)
    w = Window.orderBy(F.col("postings").desc(), F.col("position").asc())
    return top.select("position", "postings", F.row_number().over(w).cast("int").alias("rank"))


def salary_by_location(postings: DataFrame) -> DataFrame:
    """Postings and mean midpoint per application location (trimmed, case kept)."""
    loc = strip(F.col("application_location"))
    return (postings.select(F.when(loc != "", loc).alias("location"), midpoint().alias("mid"))
            .where(F.col("location").isNotNull())
            .groupBy("location")
            .agg(F.count(F.lit(1)).alias("postings"), F.count("mid").alias("with_salary"),
                 F.avg("mid").alias("mean_midpoint")))


def salary_band_histogram(postings: DataFrame, width: float = 10000.0) -> DataFrame:
    """Postings per salary band ``[k*width, (k+1)*width)`` of the midpoint."""
    return (postings.select(midpoint().alias("mid")).where(F.col("mid").isNotNull())
            .select((F.floor(F.col("mid") / width) * width).cast("double").alias("band_start"))
            .groupBy("band_start").agg(F.count(F.lit(1)).alias("postings")))


def salary_outliers_by_position(postings: DataFrame, min_rows: int = 4, k: float = 1.5) -> DataFrame:
    """Rows whose midpoint lies outside ``[q1 - k*IQR, q3 + k*IQR]`` of their
    normalised title (titles with at least ``min_rows`` midpoints)."""
    rows = (postings.select(title_key().alias("position"), "classcode", "file_name",
                            midpoint().alias("midpoint"))
            .where(F.col("midpoint").isNotNull()))
    fences = (grouped_quantiles(rows, "position", "midpoint", [0.25, 0.75], "_q")
              .transform(lambda g: titled(g, "n"))
              .where(F.col("n") >= min_rows)
              .select("position", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    # A null-safe key stops Spark from inferring a "title is not null" filter
    # that it would push under the projection; untitled rows still find no
    # partner because their group was dropped from the fences.
    joined = rows.join(fences.withColumnRenamed("position", "_pos"), rows["position"].eqNullSafe(F.col("_pos")))
    return (joined
            .where((F.col("midpoint") < F.col("q1") - k * iqr) | (F.col("midpoint") > F.col("q3") + k * iqr))
            .select("position", "classcode", "file_name", "midpoint", "q1", "q3"))


def application_channels(postings: DataFrame) -> DataFrame:
    """Share of postings by how people apply: email, remote, place or none."""
    loc = strip(F.col("application_location"))
    channel = (F.when(loc.isNull() | (loc == ""), "none")
               .when(loc.contains("@"), "email")
               .when(F.lower(loc) == "remote", "remote")
               .otherwise("place"))
    counts = postings.select(channel.alias("channel")).groupBy("channel").agg(
        F.count(F.lit(1)).alias("postings"))
    # At most four rows remain, so a whole-table window is cheap here.
    return counts.select("channel", "postings",
                         (F.col("postings") / F.sum("postings").over(Window.partitionBy())).alias("share"))


def salary_trend_by_month(postings: DataFrame) -> DataFrame:
    """Monthly count, mean and exact median of salary midpoints."""
    return (postings.select(month_of().alias("month"), midpoint().alias("mid"))
            .where(F.col("month").isNotNull() & F.col("mid").isNotNull())
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("postings"), F.avg("mid").alias("mean_midpoint"),
                 F.percentile("mid", 0.5).alias("median_midpoint")))


def degree_mix_by_position(postings: DataFrame) -> DataFrame:
    """Share of each stated degree among the postings of each title."""
    pairs = (postings.select(title_key().alias("position"), "education_length")
             .groupBy("position", "education_length").agg(F.count(F.lit(1)).alias("postings"))
             .transform(lambda g: titled(g, "postings")))
    return pairs.select("position", "education_length", "postings",
                        (F.col("postings") / F.sum("postings").over(Window.partitionBy("position")))
                        .alias("share"))


def experience_years(col: str = "experience_length") -> Column:
    """Integer years from ``5 years`` / ``8+ years`` / ``1 year``, else NULL."""
    m = rx(f"^([0-9]+)\\+? (?:years|year)$", "i")
    t = strip(F.col(col))
    return F.when(t.rlike(m), F.regexp_extract(t, m, 1).try_cast("int"))


def experience_salary_curve(postings: DataFrame) -> DataFrame:
    """Postings and mean midpoint by years of experience asked for."""
    # Rows whose experience is not a number of years form the NULL group,
    # dropped after aggregation (a filter before it would parse every value
    # twice); the predicate reads the aggregate so it stays there.
    return (postings.select(experience_years().alias("years"), midpoint().alias("mid"))
            .groupBy("years")
            .agg(F.count(F.lit(1)).alias("postings"), F.count("mid").alias("with_salary"),
                 F.avg("mid").alias("mean_midpoint"))
            .where(F.when(F.col("postings") > 0, F.col("years")).isNotNull()))


def postings_per_class_code(postings: DataFrame) -> DataFrame:
    """Per class code: rows, distinct titles and the start-date range."""
    return (postings.where(F.col("classcode").isNotNull())
            .select("classcode", title_key().alias("pos"), "start_date")
            .groupBy("classcode")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.countDistinct("pos").alias("positions"),
                 F.min("start_date").alias("first_date"),
                 F.max("start_date").alias("last_date")))


def approx_salary_quantiles(postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th/50th/90th midpoint percentiles per title (relative rank
    error about 1/accuracy); the count is exact."""
    return (postings.select(title_key().alias("position"), midpoint().alias("mid"))
            .where(F.col("mid").isNotNull())
            .groupBy("position")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.percentile_approx("mid", [0.1, 0.5, 0.9], accuracy).alias("_p"))
            .transform(lambda g: titled(g, "postings"))
            .select("position", "postings", F.col("_p")[0].alias("p10"),
                    F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90")))


def approx_distinct_positions(postings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per month: exact row count and a HyperLogLog++ estimate of distinct titles."""
    return (postings.select(month_of().alias("month"), title_key().alias("pos"))
            .where(F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.approx_count_distinct("pos", rsd).alias("distinct_positions")))


def field_fill_rates(postings: DataFrame) -> DataFrame:
    """How often each posting column is filled: non-NULL, and for strings also
    non-blank.  One pass over the table, then 13 rows."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for f in POSTING.fields:
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"{f.name}__nn"))
        if f.dataType.simpleString() == "string":
            aggs.append(F.count(F.when(strip(c) != "", 1)).alias(f"{f.name}__f"))
        else:
            aggs.append(F.count(c).alias(f"{f.name}__f"))
    wide = postings.agg(*aggs)
    rows = ", ".join(f"'{f.name}', `{f.name}__nn`, `{f.name}__f`" for f in POSTING.fields)
    long = wide.selectExpr("_total", f"stack({len(POSTING.fields)}, {rows}) as (column_name, non_null, filled)")
    return long.select(
        "column_name", F.col("_total").alias("total"), "non_null", "filled",
        F.when(F.col("_total") > 0, F.col("filled") / F.col("_total")).otherwise(F.lit(0.0)).alias("fill_rate"))


def duplicate_postings_report(postings: DataFrame) -> DataFrame:
    """Rows that occur more than once (all 13 columns equal, NULL = NULL)."""
    return (postings.groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def distinct_postings(postings: DataFrame) -> DataFrame:
    """Each distinct posting row once."""
    return postings.select(*POSTING_COLUMNS).distinct()


def text_or_empty_column(postings: DataFrame, col: str = "req") -> DataFrame:
    """The column with NULL replaced by '' (text otherwise unchanged)."""
    return postings.select(text_or_empty(F.col(col)).alias(f"{col}_or_empty"))



def cross_format_jobs(lineage_rows: DataFrame) -> DataFrame:
    """Class codes that arrived under at least two source formats: number of
    formats, rows with the code, and the sorted list of formats."""
    return (lineage_rows.where(F.col("classcode").isNotNull())
            .groupBy("classcode")
            .agg(F.countDistinct("source_type").cast("int").alias("formats"),
                 F.count(F.lit(1)).alias("postings"),
                 F.array_sort(F.collect_set("source_type")).alias("source_types"))
            .where(F.col("formats") >= 2))


# Midpoints below this are taken as hourly rates; hours in a working year.
HOURLY_CEILING = 1000.0
HOURS_PER_YEAR = 2080


def hourly_salary_postings(postings: DataFrame, ceiling: float = HOURLY_CEILING,
                           hours: int = HOURS_PER_YEAR) -> DataFrame:
    """Per normalised title: postings with a salary, how many state a midpoint
    below ``ceiling`` (an hourly rate rather than a yearly salary), their
    share, and the mean yearly midpoint once hourly rates are annualised."""
    mid = midpoint()
    yearly = F.when(mid < ceiling, mid * hours).otherwise(mid)
    return (postings.select(title_key().alias("position"), mid.alias("mid"), yearly.alias("yearly"))
            .where(F.col("mid").isNotNull())
            .groupBy("position")
            .agg(F.count(F.lit(1)).alias("with_salary"),
                 F.count(F.when(F.col("mid") < ceiling, 1)).alias("hourly"),
                 F.avg("yearly").alias("mean_yearly_midpoint"))
            .transform(lambda g: titled(g, "with_salary"))
            .select("position", "with_salary", "hourly",
                    (F.col("hourly") / F.col("with_salary")).alias("hourly_share"), "mean_yearly_midpoint"))
