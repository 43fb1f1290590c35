"""Text quality from compressed sizes.

Zstandard dictionaries are built from good and from bad labelled text.  A text
that resembles the good text compresses better with the first, and the other
way round.  The difference of the two sizes, normalised by the plain
compressed size, together with how far the text compresses at all, is
calibrated into a probability.  This is done for two views of a text: its
bytes, which show vocabulary and repetition, and its outline, where letters
become ``a`` or ``A`` and digits ``0``, which shows layout and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.common import fit_logistic, logistic, map_arrow, slices, texts


#: Maps the bytes of a text to its outline.
OUTLINE = bytes(97 if 97 <= b < 123 or b >= 128 else 65 if 65 <= b < 91 else 48 if 48 <= b < 58 else b
                for b in range(256))


def views(text: str) -> tuple[bytes, bytes]:
    raw = text.encode("utf-8", "surrogatepass")
    return raw, raw.translate(OUTLINE)


@dataclass
class CompressionModel:
    """``dictionaries`` holds, for each view, the good and the bad one."""
    dictionaries: list[tuple[bytes, bytes]] = field(default_factory=lambda: [(b"", b"")] * 2)
    level: int = 3
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def compressors(self) -> list[list[zstandard.ZstdCompressor]]:
        """For each view: without a dictionary, with the good and with the bad one."""
        made = []
        for pair in self.dictionaries:
            own = [zstandard.ZstdCompressor(level=self.level, write_content_size=False)]
            for raw in pair:
                shared = zstandard.ZstdCompressionDict(raw or b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                shared.precompute_compress(level=self.level)
                own.append(zstandard.ZstdCompressor(level=self.level, dict_data=shared, write_content_size=False))
            made.append(own)
        return made


def _signals(documents: list[str], compressors: list[list[zstandard.ZstdCompressor]]) -> np.ndarray:
    """Per text and view: the normalised size difference and the compressed
    share; then the length, and products that let the calibration bend."""
    rows = np.empty((len(documents), 5))
    for i, text in enumerate(documents):
        for v, (raw, (plain, good, bad)) in enumerate(zip(views(text), compressors, strict=True)):
            p, g, b = (len(c.compress(raw)) for c in (plain, good, bad))
            rows[i, 2 * v:2 * v + 2] = (b - g) / p, g / (len(raw) + 8)
        rows[i, 4] = np.log(len(raw) + 8) / 10
    return np.column_stack([rows] + [rows[:, i] * rows[:, j] for i in range(5) for j in range(i, 5)])


def fit(training: DataFrame, dictionary_bytes: int = 110_000, excerpt_bytes: int = 1500,
        level: int = 3) -> CompressionModel:
    """Build both dictionaries and the calibration from ``training`` (columns
    ``text`` and ``label``, 1 for good text).

    The rows are fitted on the driver, so pass a bounded sample.  One half of
    them fills the dictionaries, at most ``dictionary_bytes`` each, from
    excerpts of ``excerpt_bytes``; the other half sets the calibration, since
    text inside a dictionary compresses too well to be measured.  Lines that
    good and bad texts share tell nothing and are left out.  With one
    label only, every text gets that label's share.
    """
    rows = training.where(F.col("label").isNotNull()).orderBy(F.xxhash64("text"), "text").toArrow()
    documents, labels = texts(rows, "text"), np.array(rows.column("label").to_pylist(), dtype=np.int64)
    lines: tuple[set[str], set[str]] = (set(), set())
    for text, label in zip(documents, labels.tolist(), strict=True):
        lines[label].update(text.split("\n"))
    shared = lines[0] & lines[1]
    raw = {(view, label): b"" for view in (0, 1) for label in (0, 1)}
    for text, label in zip(documents[::2], labels[::2].tolist(), strict=True):
        own = "\n".join(line for line in text.split("\n") if line not in shared)
        for view, content in enumerate(views(own)):
            if len(raw[view, label]) < dictionary_bytes:
                raw[view, label] += content[:excerpt_bytes]
    model = CompressionModel([(raw[view, 1], raw[view, 0]) for view in (0, 1)], level)
    signals = _signals(documents[1::2], model.compressors())
    model.weights = fit_logistic(signals, labels[1::2]) if len(signals) else np.zeros(21)
    return model


def score(documents: DataFrame, model: CompressionModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key`` and ``score``: the probability that each text is good.

    The whole text is compressed.  A missing text counts as empty, and an
    empty text gets the calibrated score of size zero.  Rows keep their number
    and keys, repeated or missing ones included.
    """
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in slices(batches, "text"):
            result = logistic(_signals(texts(batch, "text"), compressors), model.weights)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(result)], ["key", "score"])

    return map_arrow(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), run,
                     f"key {kind}, score double").withColumnRenamed("key", key)
