"""Jobs over listed binary files (``binary_files``: what a binary file source
yields for the PDF and image landing folders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.decode import UTF8, Decoder, decode_documents
from hirelake.functions import fields as fx
from hirelake.sources.landing import select_documents
from hirelake.sources.tables import read_table

def selected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PDF and image files picked by case-sensitive extension, with ``kind``."""
    return select_documents(read_table(spark, tables_dir, "binary_files"))


def decoded_documents(spark: SparkSession, tables_dir: str, decoder: Decoder = UTF8,
                      observation: Observation | None = None) -> DataFrame:
    """Every selected file decoded once: ``(path, extracted_text,
    decode_error)``; a NULL or undecodable file gives '' and
    ``decode_error = true``.  Pass an ``Observation`` to receive the number of
    files and decode errors as job metrics."""
    observation = observation or Observation("decode_metrics")
    return decode_documents(selected_documents(spark, tables_dir), decoder, observation)


def _corpus_text(spark: SparkSession, tables_dir: str, kind: str, decoder: Decoder) -> DataFrame:
    files = selected_documents(spark, tables_dir).where(F.col("kind") == kind)
    decoded = decode_documents(files, decoder)
    t = F.col("extracted_text")
    return decoded.select("path", "extracted_text", "decode_error", F.lit(decoder if decoder == UTF8 else decoder.__name__).alias("decoder"),
                          fx.file_name(t).alias("file_name"), fx.position(t).alias("position"))


def pdf_corpus_text(spark: SparkSession, tables_dir: str, decoder: Decoder = UTF8) -> DataFrame:
    """Text of every selected PDF, with the file name and position read from
    it.  The stored files hold text; pass a PDF library's function for others."""
    return _corpus_text(spark, tables_dir, "PDF", decoder)


def image_corpus_text(spark: SparkSession, tables_dir: str, decoder: Decoder = UTF8) -> DataFrame:
    """The same for every selected image; pass an OCR function for real images."""
    return _corpus_text(spark, tables_dir, "IMAGE", decoder)
