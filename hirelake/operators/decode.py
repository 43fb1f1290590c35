"""Distributed decoding of binary documents.

Files whose bytes are UTF-8 text are decoded with Spark's own functions.  For
other formats (PDF text layers, scanned images) the caller passes a function
from bytes to text, which runs over Arrow batches in Python workers.  Either
way a NULL, corrupt or unreadable file becomes ``extracted_text = ''`` with
``decode_error = true`` and the job goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hirelake.plans.session import ship_code_to_workers

DECODED = "path string, extracted_text string, decode_error boolean"
#: Stands for the built-in strict UTF-8 decoder.
UTF8 = "utf8"
Decoder = Callable[[bytes], str] | str


def _decode_batches(decode: Callable[[bytes], str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, errors = [], []
            for content in batch.column("content").to_pylist():
                try:
                    texts.append("" if content is None else decode(content))
                    errors.append(content is None)
                except Exception:  # any file may be corrupt in its own way
                    texts.append("")
                    errors.append(True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array(texts, pa.string()), pa.array(errors, pa.bool_())],
                names=["path", "extracted_text", "decode_error"])
    return run


def decode_documents(files: DataFrame, decoder: Decoder, observation: Observation | str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """``(path, extracted_text, decode_error)`` for every input file.

    ``decoder`` is ``UTF8`` or a function from a file's bytes to its text.  Load
    the libraries it needs before passing it, so that a missing one fails the
    job instead of every file.  ``observation`` receives ``files`` and
    ``decode_errors`` as job metrics: an ``Observation`` for batch jobs, or a
    name under which every streaming micro-batch reports them in its progress
    (``observedMetrics``).  ``partitions`` spreads the files over that many
    tasks first, for decoders whose cost per file outweighs moving bytes.
    """
    selected = files.select("path", "content")
    if partitions:
        selected = selected.repartition(partitions)
    if decoder == UTF8:
        text = F.col("content").cast("string")
        valid = F.coalesce(F.is_valid_utf8(text), F.lit(False))
        decoded = selected.select("path", F.when(valid, text).otherwise("").alias("extracted_text"),
                                  (~valid).alias("decode_error"))
    elif callable(decoder):
        ship_code_to_workers()
        decoded = selected.mapInArrow(_decode_batches(decoder), DECODED)
    else:
        raise ValueError(f"a decoder is {UTF8!r} or a function from bytes to text, not {decoder!r}")
    if observation is not None:
        decoded = decoded.observe(observation, F.count(F.lit(1)).alias("files"),
                                  F.sum(F.col("decode_error").cast("long")).alias("decode_errors"))
    return decoded


def decode_by_kind(files: DataFrame, pdf_decoder: Decoder, image_decoder: Decoder,
                   observation: Observation | None = None) -> DataFrame:
    """Decode selected files (with ``kind`` PDF or IMAGE) with the decoder for
    their kind, in one job: ``(path, kind, extracted_text, decode_error)``."""
    parts = []
    for kind, decoder in (("PDF", pdf_decoder), ("IMAGE", image_decoder)):
        decoded = decode_documents(files.where(F.col("kind") == kind), decoder)
        parts.append(decoded.select("path", F.lit(kind).alias("kind"), "extracted_text", "decode_error"))
    out = parts[0].unionByName(parts[1])
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("files"),
                          F.sum(F.col("decode_error").cast("long")).alias("decode_errors"))
    return out
