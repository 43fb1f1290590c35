"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text seen so far, bucketed and
sorted by the SHA-256 of the text.  Documents that arrive are reduced to their
digests; those that the index lacks are found by a sort-merge anti-join, for
which the index needs no shuffle, and appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.common import checkpointed

#: A text that holds more than one in this many rows is joined by broadcast.
HOT_SHARE = 1000


def _extend_index(texts: DataFrame, index: str, buckets: int) -> DataFrame:
    """Append the ``texts`` (``digest``, ``keep``) that the index lacks; returns the index."""
    spark = texts.sparkSession
    if spark.catalog.tableExists(index):
        texts = texts.join(spark.table(index).hint("merge"), "digest", "left_anti")
    (texts.select("digest", F.col("keep").alias("kept_key")).write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))
    return spark.table(index)


def deduplicate(documents: DataFrame, index: str, key: str = "doc_id", text: str = "text",
                buckets: int | None = None) -> DataFrame:
    """Add documents to the table named ``index`` and tell which of them stay.

    One row per document, dropped ones too: ``key``, ``keep_id`` (the key of the
    document that stays), ``group_size`` (how many of the given documents have
    this text), ``kept`` and ``text_sha256``.  Texts are equal when their bytes
    are; a missing text counts as empty.  A text that the index has already
    stays with the document that brought it.  Of the others, the largest key of
    each text stays; if that key is repeated or all keys are missing, one of its
    rows does.  Adding the same documents again, for example after a run that
    was stopped, gives the same answer.

    ``buckets`` is set when the table is made and must not change afterwards; it
    defaults to the session's number of shuffle partitions.  One job at a time
    may add to an index.
    """
    spark = documents.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))
    # Written once: row numbers then stay the same, and texts are read once.
    rows = checkpointed(documents.select(F.col(key).alias("key"), digest.alias("digest"),
                                         F.monotonically_increasing_id().alias("row")))
    texts = checkpointed(rows.groupBy("digest").agg(F.max(F.struct("key", "row")).alias("last"),
                                                    F.count(F.lit(1)).alias("copies"))
                         .select("digest", F.col("last.key").alias("keep"), F.col("last.row").alias("last"), "copies"))
    known = _extend_index(texts, index, buckets)
    groups = checkpointed(texts.drop("keep").join(known.hint("merge"), "digest"))
    # Rows of a very common text stay where they are; there are fewer than HOT_SHARE such texts.
    hot = groups.where(F.col("copies") * HOT_SHARE > rows.count())
    found = rows.join(F.broadcast(hot), "digest").unionByName(
        rows.join(F.broadcast(hot.select("digest")), "digest", "left_anti").join(groups, "digest"))
    return found.select(F.col("key").alias(key), F.col("kept_key").alias("keep_id"), F.col("copies").alias("group_size"),
                        ((F.col("row") == F.col("last")) & F.col("key").eqNullSafe(F.col("kept_key"))).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
