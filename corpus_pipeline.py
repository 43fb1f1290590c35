"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept and is written as
Parquet before the next one reads it, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import compression, near_duplicates, packing, repeated_passages, toxicity
from hirelake.llm.common import labelled_texts
from hirelake.llm.queries import QUALITY_ROWS, TOXICITY_ROWS, TRAINING_CHARS, tokenizer_file
from hirelake.plans.session import checkpoint_root
from hirelake.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Documents at least this likely to be toxic go; those less likely to be good go.
TOXIC, GOOD = 0.3, 0.3


def _rows(docs: DataFrame) -> DataFrame:
    """Whole documents in one column, so that a score stays with its document."""
    return docs.select(F.struct(*COLUMNS).alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic spans."""
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.fit(labelled_texts(docs, labels, "toxic", TOXICITY_ROWS, TRAINING_CHARS))
    return toxicity.score(_rows(docs), model, key="row").where(F.col("score") < TOXIC).select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that compress like good text."""
    labels = read_table(spark, sf_dir, "labels")
    model = compression.fit(labelled_texts(docs, labels, "quality", QUALITY_ROWS, TRAINING_CHARS))
    return compression.score(_rows(docs), model, key="row").where(F.col("score") >= GOOD).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class, that with the smallest key.
    Of rows that repeat both key and text one stays."""
    classes = near_duplicates.near_duplicate_classes(docs)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("first")).distinct()
    return (docs.join(first, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
            .dropDuplicates(["doc_id", "text"]).select(*COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have.  A character that
    loses some of its bytes goes as a whole; a text may become empty."""
    cleaned = repeated_passages.remove_repeated_passages(docs, carry=("lang", "source"), whole_characters=True)
    return cleaned.select("doc_id", F.col("kept").cast("string").alias("text"), "carried.lang", "carried.source").withColumn(
        "n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode(), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("suffix-array dedup", cut_repeats),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; stage results go to the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
