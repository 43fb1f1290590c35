"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers split the same bytes, so their tokens can be laid side by side.
Tokens whose byte ranges overlap are linked, and offsets where tokens of both
end at once cut a text into groups.

All texts of a batch are merged in lockstep.  One NumPy state vector holds a
place in the left and in the right tokens for each of them; a step links the
tokens at all places, marks the cuts and moves on whichever token ends first.
Finished texts leave the vector.  A long text takes part as several stretches,
so that it doesn't go on alone when all others are done.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelake.llm.byte_pairs import byte_level_tokens
from hirelake.llm.common import kept_by_worker, map_arrow, slices, texts, written
from hirelake.llm.packing import text_encoder

#: Left tokens of one stretch of the state vector.
STRETCH = 256
#: Most pairs of ids that are broadcast when links are counted.
FREQUENT_PAIRS = 1 << 18


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a sentence piece model."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())]


def merge(left_end: np.ndarray, right_end: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two rows of tokens over the same bytes, given where each
    token ends: places of the left and the right token, and whether both end
    there.  ``first`` lists the left tokens at which a text begins."""
    start = np.unique(np.concatenate([first, np.arange(0, len(left_end), STRETCH)]))
    stop = np.append(start[1:], len(left_end))
    begins = np.where(start > 0, left_end[start - 1], 0)
    i, j = start, np.searchsorted(right_end, begins, side="right")
    links = []
    while len(i):
        a, b = left_end[i], right_end[j]
        links.append((i, j, a == b))
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    return tuple(np.concatenate(part) for part in zip(*links, strict=True))


class Aligner:
    """Aligns batches of texts; built once per task."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        self.right = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.tokens = byte_level_tokens(Tokenizer.from_str(byte_level_json)), piece_tokens(self.right)
        self.sizes = tuple(np.array([len(t) for t in side]) for side in self.tokens)
        # Every id as text, followed by the sign that comes after it: inside and at the end of a group's side.
        self.signs = tuple(np.array([[f"{i}," for i in range(len(side))], [f"{i}{end}" for i in range(len(side))]], object)
                           for side, end in zip(self.tokens, "|;", strict=True))
        self.encode_left = text_encoder(byte_level_json)

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers for the text after a space, or None where they
        don't stand for the same bytes."""
        if not text:
            return None
        found = np.frombuffer(self.encode_left(" " + text), "<u4"), np.array(self.right.encode(text), np.uint32)
        same = (" " + text).encode("utf-8", "surrogatepass")
        whole = all(b"".join(map(tokens.__getitem__, ids.tolist())) == same
                    for tokens, ids in zip(self.tokens, found, strict=True))
        return found if whole else None

    def align(self, values: list[str]) -> list[pa.Array]:
        """Columns of :func:`align_documents` after the key."""
        found = [self.ids(v) for v in values]
        texts_in = [n for n, ids in enumerate(found) if ids is not None]
        none = np.zeros(0, np.uint32)
        left, right = (np.concatenate([none, *(found[n][side] for n in texts_in)]) for side in (0, 1))
        n_left, n_right = (np.array([0 if ids is None else len(ids[side]) for ids in found], np.int64) for side in (0, 1))
        groups, n_groups, n_links = [""] * len(values), n_left * 0, n_left * 0
        pair, times, of_text = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if texts_in:
            owner = np.repeat(np.arange(len(values)), n_left)
            a, b, cut = merge(np.cumsum(self.sizes[0][left]), np.cumsum(self.sizes[1][right]),
                              (np.cumsum(n_left) - n_left)[texts_in])
            n_links = np.bincount(owner[a], minlength=len(values))
            n_groups = np.bincount(owner[a[cut]], minlength=len(values))
            groups = self._written_groups(left, right, a[cut], b[cut], n_left + n_right)
            # Distinct pairs of ids of each text.
            pairs, pair_of = np.unique((left[a].astype(np.int64) << 32) | right[b], return_inverse=True)
            keys, times = np.unique(owner[a] * len(pairs) + pair_of, return_counts=True)
            of_text, pair = keys // len(pairs), pairs[keys % len(pairs)]
        offsets = pa.array(np.searchsorted(of_text, np.arange(len(values) + 1)), pa.int32())
        return [*(pa.array(c, pa.int64()) for c in (n_left, n_right, n_groups, n_links)), pa.array(groups, pa.string()),
                pa.ListArray.from_arrays(offsets, pa.array(pair, pa.int64())),
                pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))]

    def _written_groups(self, left, right, left_cut, right_cut, size) -> list[str]:
        """Groups of each text as ``a1,a2|b1;a3|b2,b3``, from the last tokens of all groups."""
        last = tuple(np.zeros(len(ids), np.int64) for ids in (left, right))
        last[0][left_cut], last[1][right_cut] = 1, 1
        # A group's left tokens come after the right ones of all groups before it.
        left_cut, right_cut = np.sort(left_cut), np.sort(right_cut)
        before = tuple(np.cumsum(side) - side for side in last)
        signs = np.empty(len(left) + len(right), object)
        signs[np.arange(len(left)) + np.append(0, right_cut + 1)[before[0]]] = self.signs[0][last[0], left]
        signs[np.arange(len(right)) + left_cut[before[1]] + 1] = self.signs[1][last[1], right]
        signs, end = signs.tolist(), np.cumsum(size)
        return ["".join(signs[e - n:e])[:-1] for e, n in zip(end.tolist(), size.tolist(), strict=True)]


def align_documents(documents: DataFrame, byte_level_json: str, piece_model: bytes, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Align a byte-level tokenizer (left) with a sentence piece model (right).

    One row per document: ``key``, the number of tokens ``n_left`` and
    ``n_right``, ``n_groups``, ``n_links``, the ``groups`` with the ids of both
    sides (``a1,a2|b1;a3|b2,b3``), and the distinct linked ``pairs`` of ids
    (left id times 2**32 plus right id) with how many ``times`` each is linked.

    The text is read after one space, which sentence piece models add.  Texts
    that are missing or empty, or whose tokens don't stand for the same bytes on
    both sides, have no tokens: zeros, an empty text and empty lists.  Rows keep
    their number and keys, repeated or missing ones included.
    """
    kind = documents.schema[key].dataType.simpleString()
    name = "aligner " + hashlib.sha256(byte_level_json.encode() + piece_model).hexdigest()
    columns = {"n_left": "bigint", "n_right": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups": "string",
               "pairs": "array<bigint>", "times": "array<int>"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_by_worker(name, lambda: Aligner(byte_level_json, piece_model))
        for batch in slices(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("key"), *aligner.align(texts(batch, "text"))],
                                             ["key", *columns])

    return map_arrow(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), run,
                     f"key {kind}, " + ", ".join(map(" ".join, columns.items()))).withColumnRenamed("key", key)


def link_support(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Rows of :func:`align_documents` with how well their links are supported
    by the whole collection, in place of ``pairs`` and ``times``.

    A pair of ids counts in how many documents it is linked.  ``count_sum`` adds
    up the counts of a document's links, and ``n_best`` tells how many of them
    have the highest count of their left id, ties included.

    Pairs that hold more than one in ``frequent_pairs`` of all occurrences are
    fewer than that number, so they are broadcast; the others have no hot key
    and are joined by a shuffle.
    """
    rows = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignment")
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    same_left = Window.partitionBy(F.shiftright("pair", 32))  # at most one row per right id
    counts = written(counts.withColumn("best", F.col("count") == F.max("count").over(same_left)), "pair-counts")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("count") * frequent_pairs > total)
    marked = links.join(F.broadcast(frequent), "pair", "left")
    rare = marked.where("count IS NULL").select("_row", "pair", "times").join(
        counts.where(F.col("count") * frequent_pairs <= total), "pair")
    sums = (marked.where("count IS NOT NULL").unionByName(rare).groupBy("_row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    return (rows.drop("pairs", "times").join(sums, "_row", "left").drop("_row")
            .fillna(0, ["n_best", "count_sum"]))
