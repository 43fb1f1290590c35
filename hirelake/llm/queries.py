"""Jobs over the stored text tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (
    byte_pairs,
    centroids,
    compression,
    digest_index,
    fingerprints,
    licences,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    token_alignment,
    toxicity,
    web_pages,
)
from hirelake.llm.common import fold, labelled_texts
from hirelake.sources.tables import read_table

#: Labelled texts per class that a model is fitted on, and the longest of them.
QUALITY_ROWS, TOXICITY_ROWS, TRAINING_CHARS = 2500, 1500, 20_000


def _held_out(scored: DataFrame, folds: int, held: int) -> DataFrame:
    return scored.withColumns({"held_out": fold(F.col("doc_id"), folds) == held,
                               "predicted": (F.col("score") >= 0.3).cast("int")})


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by compression, learned from four of five folds."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = compression.fit(labelled_texts(documents, labels.where(fold(F.col("doc_id"), 5) != 0), "quality",
                                           QUALITY_ROWS, TRAINING_CHARS))
    return _held_out(compression.score(documents, model), 5, 0).select("doc_id", "held_out", "score", "predicted")


def toxic_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = toxicity.fit(labelled_texts(documents, labels.where(fold(F.col("doc_id"), 4) != 2), "toxic",
                                        TOXICITY_ROWS, TRAINING_CHARS))
    return (_held_out(toxicity.score(documents, model), 4, 2)
            .select("doc_id", "held_out", "score", "predicted", "spans"))


def tokenizer_file(name: str) -> bytes:
    """A file of the public tokenizers in the folder that TOKENIZER_DIR names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"),
                                    tokenizer_file("byte_bpe_50k.json").decode(), end_id=2)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to byte-pair ids and decoded again, as digests."""
    vocabulary = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_pairs.encoding_digests(read_table(spark, tables_dir, "documents"), vocabulary)


def rule_filtered_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep: fixed limits on words and repetition, then a
    decision list learned from labelled documents."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    known = labelled_texts(documents, labels, "quality", QUALITY_ROWS, TRAINING_CHARS)
    training = quality_rules.text_statistics(known.withColumn("row", F.struct("label")), "row")
    rules = quality_rules.learn_rules(training.withColumn("label", F.col("row.label")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.text_statistics(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~quality_rules.rejected(rules)).alias("kept"))


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents")).withColumns(
        {c: F.array_join(c, ",") for c in ("base_labels", "labels")}).drop("detections")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose last
    quarter comes from the next document, and how alike they are."""
    rows = fingerprints.with_next_text(read_table(spark, tables_dir, "documents"))
    n = F.length("text")
    replaced = F.floor(n / 4).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - replaced),
                                              F.substring("next_text", F.lit(1), replaced)))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"),
                       F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "text", "edited", "next_text")
    return fingerprints.fingerprint_versions(rows, ["text", "edited", "next_text"]).select(
        "doc_id", "n_chars", "edited_sha256", F.col("fingerprints")[0].alias("fingerprint"),
        F.col("fingerprints")[1].alias("edited_fingerprint"), F.col("likeness")[0].alias("near_edited"),
        F.col("likeness")[1].alias("near_next"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return web_pages.extract_main_text(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents already have, as digests."""
    cleaned = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence piece tokenizer line up in
    every document, and how common their links are."""
    aligned = token_alignment.align_documents(read_table(spark, tables_dir, "documents"),
                                              tokenizer_file("byte_bpe_50k.json").decode(),
                                              tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return token_alignment.link_support(aligned.withColumn("groups", digest)).select(
        "doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links", "n_best",
        "count_sum", F.col("groups").alias("groups_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every complete embedding."""
    return centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each set of equal texts stays, by a new digest index."""
    return digest_index.deduplicate(read_table(spark, tables_dir, "documents"), f"text_digests_{uuid.uuid4().hex}")
