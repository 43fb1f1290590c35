"""Exact removal of passages that repeat across documents.

Two documents share a passage where a string of ``LENGTH`` bytes starts in
both.  To find these without moving every suffix of the corpus:

1. Each such string is represented by the smallest hash among its short byte
   runs, its anchor.  Equal strings have equal anchors.  Neighbouring strings
   with the same anchor make up one stretch of the document.
2. Anchors are gathered.  Only those in several documents go on.  Equal
   stretches are merged, and the smallest document keeps them.
3. Stretches that differ but share an anchor are compared with a suffix array.
   Only suffixes smaller than their successors are sorted directly, the others
   are induced from them bucket by bucket.  Suffixes with ``LENGTH`` bytes in
   common are then neighbours.
4. An anchor that very many different stretches share would be too much for one
   suffix array.  Its strings are told apart by hash and gathered one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.common import checkpointed, map_arrow, slices, texts

LENGTH, RUN = 50, 16
_PLACE_BITS = 28
_TABLE = np.random.default_rng(20_240_301).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Stretches that one suffix array compares, about.
_BUCKET = 20_000


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def stretches(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split a byte text into stretches: their anchor hash, a hash of all their
    bytes, where they start, and how many strings of ``LENGTH`` bytes they hold."""
    n = len(raw) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    value = _TABLE[raw]
    run, size = value, 1
    while size < RUN:  # hashes of ever longer byte runs
        run = run[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + run[size:]
        size *= 2
    run = _mix(run)
    place = np.uint64((1 << _PLACE_BITS) - 1)
    least, size = (run & ~place) | np.arange(len(run), dtype=np.uint64), 1
    width = LENGTH - RUN + 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:n], least[width - size:width - size + n])
    anchor = (least & place).astype(np.int64)
    start = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    count = np.diff(np.r_[start, n])
    total = np.r_[np.uint64(0), np.cumsum(value * _powers(_INVERSE, len(raw)), dtype=np.uint64)]
    content = (total[start + count + LENGTH - 1] - total[start]) * _powers(_BASE, n)[start]
    return run[anchor[start]], _mix(content + count.astype(np.uint64)), start, count


def suffix_order(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Suffixes of ``text`` (bytes; 0 ends a passage) in order of at least their
    first ``depth`` bytes, by two-stage sorting."""
    n = len(text)
    follows = np.r_[text[1:], 0]
    # A suffix is smaller than its successor if its first different byte is.
    change = np.flatnonzero(text != follows)
    rises = np.zeros(n, bool)
    if len(change):
        next_change = change[np.minimum(np.searchsorted(change, np.arange(n)), len(change) - 1)]
        rises = text[next_change] < follows[next_change]
    rises |= text == 0
    keys = np.lib.stride_tricks.sliding_window_view(np.r_[text, np.zeros(depth, np.uint8)], depth)[:n]
    direct = np.flatnonzero(rises)
    direct = direct[np.argsort(np.ascontiguousarray(keys[direct]).view(f"S{depth}").ravel(), kind="stable")]
    by_byte = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def induce(suffixes: np.ndarray, byte: int) -> np.ndarray:
        """Put the larger predecessors of sorted suffixes into their buckets;
        those of the bucket being scanned are returned."""
        before = suffixes[suffixes > 0] - 1
        before = before[~rises[before]]
        first = text[before]
        for b in np.unique(first).tolist():
            if b != byte:
                induced[b].append(before[first == b])
        return before[first == byte]

    for byte in range(256):
        fresh = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        while len(fresh):
            order.append(fresh)
            fresh = induce(fresh, byte)
        own = direct[by_byte[byte]:by_byte[byte + 1]]
        order.append(own)
        if len(own):
            induce(own, byte)
    return np.concatenate(order)


def shared_with_smaller(passages: list[bytes], owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``LENGTH`` bytes that also start in a passage of a smaller
    owner, as (passage, offset)."""
    text = np.frombuffer(b"".join(p + b"\xff" for p in passages), np.uint8) + np.uint8(1)  # UTF-8 has no 255
    size = np.array([len(p) + 1 for p in passages])
    begin = np.cumsum(size) - size
    order = suffix_order(text)
    of = np.searchsorted(begin, order, side="right") - 1
    whole = order + LENGTH < begin[of] + size[of]
    order, of = order[whole], of[whole]
    if not len(order):
        return of, order
    keys = np.lib.stride_tricks.sliding_window_view(text, LENGTH)
    same = np.r_[False, np.concatenate([
        (keys[order[i:i + 65_536]] == keys[order[i + 1:i + 65_537]]).all(1) if i + 65_536 < len(order)
        else (keys[order[i:-1]] == keys[order[i + 1:]]).all(1) for i in range(0, len(order), 65_536)])]
    first = np.flatnonzero(~same)
    smallest = np.repeat(np.minimum.reduceat(owner[of], first), np.diff(np.r_[first, len(order)]))
    late = owner[of] > smallest
    return of[late], (order - begin[of])[late]


def _tag(raw: bytes) -> int:
    """Tells texts with the same key apart."""
    return int.from_bytes(hashlib.blake2b(raw, digest_size=2).digest(), "little")


def _stretches_of(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            parts = []
            for text, owner in zip(texts(batch, "text"), batch.column("owner").to_pylist(), strict=True):
                raw = text.encode("utf-8", "surrogatepass")
                anchor, content, start, count = stretches(np.frombuffer(raw, np.uint8))
                parts.append((anchor.view(np.int64), content.view(np.int64), np.full(len(start), owner),
                              ((start << 6 | count) << 16) | _tag(raw)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)],
                                             ["anchor", "content", "owner", "place"])

    return map_arrow(rows.select("owner", "text"), run, "anchor bigint, content bigint, owner bigint, place bigint")


def by_anchor_size(passages: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Stretches whose anchor at most ``limit`` of them share, and the others.
    There are few such common anchors: at most one for ``limit`` stretches."""
    common = F.broadcast(passages.groupBy("anchor").count().where(F.col("count") > limit).select("anchor"))
    return passages.join(common, "anchor", "left_anti"), passages.join(common, "anchor", "left_semi")


def _late_strings(passages: DataFrame) -> DataFrame:
    """Strings of ``LENGTH`` bytes that also start in a stretch of a smaller
    owner, as ``owner`` and ``place``.  No step holds all stretches of an anchor."""
    offset = F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH)).alias("offset")
    strings = passages.select("anchor", "owner", "place", "bytes", offset).select(
        "anchor", F.xxhash64(F.substring("bytes", F.col("offset") + 1, F.lit(LENGTH))).alias("string"), "owner",
        F.shiftleft(F.shiftleft(F.shiftright("place", 22) + F.col("offset"), 6).bitwiseOR(F.lit(1)), 16)
        .bitwiseOR(F.col("place").bitwiseAND(0xFFFF)).alias("place"))
    first = (strings.groupBy("anchor", "string").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
             .where("first < last").select("anchor", "string", "first"))
    return strings.join(first, ["anchor", "string"]).where("owner > first").select("owner", "place")


def _compared(rows: DataFrame) -> DataFrame:
    """Cut the asked stretches out of their documents and compare those that
    share an anchor: parts to remove, as ``owner`` and ``place``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            out: list[tuple] = []
            for text, owner, asked in zip(texts(batch, "text"), batch.column("owner").to_pylist(),
                                          batch.column("asked").to_pylist(), strict=True):
                raw = text.encode("utf-8", "surrogatepass")
                tag = _tag(raw)
                for ask in asked:
                    place = ask["place"]
                    if place & 0xFFFF == tag:
                        start = place >> 22
                        out.append((ask["anchor"], owner, place, raw[start:start + (place >> 16 & 63) + LENGTH - 1]))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]),
                                              pa.array(columns[3], pa.binary())], ["anchor", "owner", "place", "bytes"])

    def compare(table: pa.Table) -> pa.Table:
        owner, place = (table.column(c).to_numpy() for c in ("owner", "place"))
        of, offset = shared_with_smaller(table.column("bytes").to_pylist(), owner)
        start = (place[of] >> 22) + offset
        return pa.table({"owner": owner[of], "place": ((start << 6 | 1) << 16) | (place[of] & 0xFFFF)})

    passages = checkpointed(map_arrow(rows, cut, "anchor bigint, owner bigint, place bigint, bytes binary"))
    few, many = by_anchor_size(passages, _BUCKET // 4)
    buckets = max(1, passages.count() // _BUCKET)
    return (few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets))).applyInArrow(compare, "owner bigint, place bigint")
            .unionByName(_late_strings(many)))


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text",
                             carry: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``LENGTH`` bytes that also starts
    in a document with a smaller key.

    Columns: ``key``, ``n_bytes``, ``kept`` (the remaining UTF-8 bytes, joined)
    and ``removed``, the removed runs as (start, end) in bytes.  All strings are
    judged on the input.  A missing text counts as empty; a missing key is
    smaller than all others; documents with the same key don't affect each
    other, and each gets its own row.  Columns named in ``carry`` are kept in
    ``carried``.  With ``whole_characters`` a character that loses some of its
    bytes goes as a whole, so ``kept`` is valid UTF-8.
    """
    rows = documents.select(F.struct(key, *carry).alias("carried"),
                            F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("owner"),
                            F.coalesce(F.col(text), F.lit("")).alias("text"))
    equal, near = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    found = (_stretches_of(rows)
             .withColumn("first", F.min("owner").over(equal))
             .withColumns({"low": F.min("owner").over(near), "high": F.max("owner").over(near),
                           "mixed": F.min("content").over(near) != F.max("content").over(near)})
             .where("low != high"))
    # Later copies of a stretch go; its first owner asks how much of it others have.
    late = F.col("owner") > F.col("first")
    found = checkpointed(found.where(late | F.col("mixed")).groupBy("owner").agg(
        F.collect_list(F.when(late, F.col("place"))).alias("cuts"),
        F.collect_list(F.when(~late, F.struct("anchor", "place"))).alias("asked")))
    asked = rows.join(found.where(F.size("asked") > 0).select("owner", "asked"), "owner")
    more = _compared(asked.select("owner", "text", "asked")).groupBy("owner").agg(F.collect_list("place").alias("more"))
    spans = (found.select("owner", "cuts").join(more, "owner", "full")
             .select("owner", F.concat(*(F.coalesce(c, F.array().cast("array<bigint>")) for c in ("cuts", "more")))
                     .alias("cuts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches, "text", 4 << 20):
            size, kept, removed = [], [], []
            for value, cuts in zip(texts(batch, "text"), batch.column("cuts"), strict=True):
                raw = value.encode("utf-8", "surrogatepass")
                runs = np.zeros((0, 2), np.int64)
                if cuts.is_valid and len(cuts):
                    place = cuts.values.to_numpy()
                    place = place[place & 0xFFFF == _tag(raw)]
                    change = np.zeros(len(raw) + 1, np.int64)
                    np.add.at(change, place >> 22, 1)
                    np.add.at(change, (place >> 22) + (place >> 16 & 63) + LENGTH - 1, -1)
                    covered = np.cumsum(change) > 0
                    if whole_characters:
                        character = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
                        lost = np.zeros(len(raw) + 1, bool)
                        lost[character[covered[:-1]]] = True
                        covered[:-1] = lost[character]
                    runs = np.flatnonzero(np.diff(np.r_[False, covered])).reshape(-1, 2)
                    kept.append(np.frombuffer(raw, np.uint8)[~covered[:-1]].tobytes())
                else:
                    kept.append(raw)
                size.append(len(raw))
                removed.append([{"start": a, "end": b} for a, b in runs.tolist()])
            yield pa.RecordBatch.from_arrays([
                batch.column("carried"), pa.array(size, pa.int64()), pa.array(kept, pa.binary()),
                pa.array(removed, span)], ["carried", "n_bytes", "kept", "removed"])

    kind = rows.schema["carried"].dataType.simpleString()
    return map_arrow(rows.join(spans, "owner", "left").select("carried", "text", "cuts"), run,
                     f"carried {kind}, n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
                     ).select(F.col("carried")[key].alias(key), "n_bytes", "kept", "removed", "carried")
