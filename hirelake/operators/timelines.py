"""Jobs over time: the history of their terms, and how many are open each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import normalize_title
from hirelake.operators.analytics import title_key
from hirelake.operators.extract import record_start_date


def job_terms_history(postings: DataFrame) -> DataFrame:
    """Versions of each job's advertised title and pay.

    A job is a class code.  On each date the terms of its greatest posting hold
    (ordered as on the job board); a version is an unbroken run of dates with
    equal terms, where missing values equal each other.  ``valid_to`` is the day
    before the next version, missing for the last.  Postings without a code or a
    date are left out.

    Postings are first reduced to one row per job and date, before the shuffle,
    so a code that holds a third of them brings one row per date to the window.
    """
    # File name, title and pay decide which posting is the greatest as far as terms can differ.
    terms = ("position", "salary_start", "salary_end")
    by_date = (postings.where("classcode != '' AND start_date IS NOT NULL")
               .groupBy("classcode", "start_date").agg(F.max(F.struct("file_name", *terms)).alias("last"))
               .select("classcode", "start_date", "last.*")
               .select("classcode", "start_date", F.struct(title_key().alias("position"), *terms[1:]).alias("terms")))
    dates = Window.partitionBy("classcode").orderBy("start_date")
    first = F.lag("start_date").over(dates).isNull()
    versions = by_date.withColumn("new", first | ~F.col("terms").eqNullSafe(F.lag("terms").over(dates))).where("new")
    return versions.select("classcode", F.col("start_date").alias("valid_from"),
                           F.date_sub(F.lead("start_date").over(dates), 1).alias("valid_to"), "terms.*")


def open_jobs_by_day(records: DataFrame) -> DataFrame:
    """Open jobs per normalised title and calendar day, from the ``position``,
    ``start_date`` and ``end_date`` texts of records.

    A job is open from its start to its end, both included; ``opened`` counts
    jobs that start on the day, ``closing`` those whose last day it is.  Records
    without a title or one of the dates, or that end before they start, are left
    out; repeated ones each count.  Days on which nothing is open have no row.

    Only days on which something changes are summed up, so a title's running
    total never takes more rows than there are such days; the days between are
    filled in afterwards.
    """
    jobs = records.select(normalize_title(F.col("position")).alias("position"),
                          record_start_date(F.col("start_date")).alias("start"),
                          record_start_date(F.col("end_date")).alias("end"))
    one, none = F.lit(1), F.lit(0)

    def event(day, change, opened, closing):
        return F.struct(day.alias("day"), change.alias("change"), opened.alias("opened"), closing.alias("closing"))

    events = F.array(event(F.col("start"), one, one, none), event(F.col("end"), none, none, one),
                     event(F.date_add("end", 1), F.lit(-1), none, none))
    changes = (jobs.where("position IS NOT NULL AND start <= end").select("position", F.inline(events))
               .groupBy("position", "day").agg(*[F.sum(c).alias(c) for c in ("change", "opened", "closing")]))
    days = Window.partitionBy("position").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.col("day"))
    spans = changes.select("position", "day", until.alias("until"), F.sum("change").over(days).alias("open_jobs"),
                           "opened", "closing").where("open_jobs > 0")
    # The first day of a span has its changes, the others none.
    filled = spans.select("*", F.posexplode(F.sequence("day", "until")).alias("place", "date"))
    return filled.select("position", F.col("date").alias("day"), "open_jobs",
                         *[F.when(F.col("place") == 0, F.col(c)).otherwise(0).alias(c) for c in ("opened", "closing")])
