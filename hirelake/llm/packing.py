"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are tokenised and those longer than a sequence are cut.  Full pieces
are sequences of their own.  The others are spread over blocks of bounded size;
each block is packed by several islands, every one a population of packings.
Crossover puts well-filled sequences of one packing into another, takes out the
sequences that now hold a document twice, and best-fits the displaced
documents.  After each epoch the best packing of an island moves to the next
one.  Islands are rows of a DataFrame, so Spark spreads and recovers them.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelake.llm.byte_pairs import SPLIT_PATTERN, byte_level_tokens
from hirelake.llm.common import checkpointed, kept_by_worker, map_arrow, slices, texts

BLOCK_ITEMS = 4096


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all are full but the first."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def text_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Encodes whole texts as 32-bit little-endian ids; what looks like a special
    token is encoded as any other text.

    A plain byte-level tokenizer whose ids follow the order of its merges has the
    same ids in the tiktoken library, which finds them in a third of the time."""
    tokenizer, about = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    model, split = about["model"], about["pre_tokenizer"] or {}
    merged = [model["vocab"].get("".join(m) if isinstance(m, list) else m.replace(" ", "")) for m in model.get("merges", [])]
    if (split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space")
            or about["normalizer"] or model.get("ignore_merges") or merged != sorted(merged)):
        return encode
    special = {t["id"] for t in about["added_tokens"]}
    ranks = {token: i for i, token in enumerate(byte_level_tokens(tokenizer)) if i not in special}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode_plain(text: str) -> bytes:
        try:
            return plain.encode_to_numpy(text).astype("<u4").tobytes()
        except ValueError:  # its pattern gives up on runs of about a million spaces
            return encode(text)

    return encode_plain


def tokenised_pieces(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document: ``key``, ``piece``,
    ``start``, ``length`` and ``ids_crc32``, the checksum of its 32-bit ids."""
    kind = documents.schema[key].dataType.simpleString()
    name = "text encoder " + hashlib.sha256(tokenizer_json.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_by_worker(name, lambda: text_encoder(tokenizer_json))
        end = end_id.to_bytes(4, "little")
        for batch in slices(batches, "text"):
            owner, rows = [], []
            for i, value in enumerate(texts(batch, "text")):
                ids = encoder(value) + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    owner.append(i)
                    rows.append((piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(owner, pa.int64())),
                                              pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                                             ["key", "piece", "start", "length", "ids_crc32"])

    return map_arrow(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), run,
                     f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(lengths: list[int], free: list[int], capacity: int) -> list[int]:
    """Put each length into the fullest bin that has room, or a new one; returns
    their bins.  ``free`` is the room of the bins so far and is updated."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for b, room in enumerate(free):
        by_room[room].append(b)
        rooms |= 1 << room
    chosen = []
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            b, room = len(free), capacity
            free.append(capacity)
        free[b] = room - length
        by_room[free[b]].append(b)
        rooms |= 1 << free[b]
        chosen.append(b)
    return chosen


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> float:
    """Fewer bins are better; among equals, those that leave room in few bins."""
    load = np.bincount(bins, lengths) / capacity
    return float(np.square(load).mean()) - len(load)


def crossover(lengths: np.ndarray, a: np.ndarray, b: np.ndarray, capacity: int, random: np.random.Generator,
              injected: int = 24) -> np.ndarray:
    """A copy of packing ``a`` that takes over some well-filled bins of ``b``."""
    load = np.bincount(b, lengths)
    full = np.argsort(-load, kind="stable")[:max(1, len(load) // 2)]
    source = np.zeros(len(load), bool)
    source[random.choice(full, min(injected, len(full)), replace=False)] = True
    taken = source[b]
    broken = np.zeros(a.max() + 1, bool)
    broken[a[taken]] = True
    displaced = np.flatnonzero(broken[a] & ~taken)
    child = np.where(taken, b + len(broken), a)
    child[displaced] = -1
    used, dense = np.unique(child, return_inverse=True)
    dense = dense - int(used[0] == -1)
    free = (capacity - np.bincount(dense[child >= 0], lengths[child >= 0])).astype(int).tolist()
    displaced = displaced[np.argsort(-lengths[displaced], kind="stable")]
    dense[displaced] = best_fit(lengths[displaced].tolist(), free, capacity)
    return dense


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, random: np.random.Generator,
           size: int = 6, children: int = 40) -> list[np.ndarray]:
    """One epoch of an island; returns its packings, the best one first."""
    while len(population) < size:
        blur = lengths * random.uniform(1 - 0.02 * len(population), 1, len(lengths))
        order = np.argsort(-blur, kind="stable")
        bins = np.empty(len(lengths), np.int64)
        bins[order] = best_fit(lengths[order].tolist(), [], capacity)
        population = [*population, bins]
    scored = sorted(((fitness(lengths, p, capacity), i, p) for i, p in enumerate(population)), key=lambda s: -s[0])
    for n in range(children):
        i, j = random.choice(len(scored), 2, replace=False)
        child = crossover(lengths, scored[min(i, j)][2], scored[max(i, j)][2], capacity, random)
        value = fitness(lengths, child, capacity)
        if value > scored[-1][0]:
            scored[-1] = value, len(population) + n, child
            scored.sort(key=lambda s: -s[0])
    return [p for _, _, p in scored[:size]]


def offsets(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Where each item starts in its bin."""
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.r_[True, np.diff(bins[order]) > 0] if len(bins) else np.zeros(0, bool)
    out = np.empty(len(bins), np.int64)
    out[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    return out


def _epoch(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                random = np.random.default_rng([row["block"], row["island"], epoch])
                packings = [np.array(p, np.int64) for p in row["packings"]]
                best = evolve(lengths, packings, capacity, random)
                yield pa.RecordBatch.from_pylist([{
                    "block": row["block"], "island": row["island"], "lengths": row["lengths"],
                    "packings": [p.tolist() for p in best[:3]], "fitness": fitness(lengths, best[0], capacity),
                    "offsets": offsets(lengths, best[0]).tolist()}], schema)

    ints = pa.list_(pa.int32())
    schema = pa.schema([("block", pa.int64()), ("island", pa.int32()), ("lengths", ints),
                        ("packings", pa.list_(ints)), ("fitness", pa.float64()), ("offsets", ints)])
    return map_arrow(islands.select("block", "island", "lengths", "packings"), run,
                     "block bigint, island int, lengths array<int>, packings array<array<int>>, fitness double, "
                     "offsets array<int>")


def pack(pieces: DataFrame, capacity: int, islands: int = 2, epochs: int = 2) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (a table with a ``length``
    between 1 and ``capacity``; its other columns are kept).

    Pieces of a sequence lie there without gaps from 0.  Equal pieces are
    packed one by one; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    numbered = checkpointed(pieces.select(F.struct(*columns).alias("item"), "length",
                                          F.monotonically_increasing_id().alias("number")))
    full = numbered.where(F.col("length") >= capacity)
    short = numbered.where(F.col("length") < capacity)
    blocks = max(1, round(short.count() / BLOCK_ITEMS))
    grouped = checkpointed(short.groupBy(F.pmod(F.xxhash64("number"), F.lit(blocks)).alias("block"))
                           .agg(F.array_sort(F.collect_list(F.struct("number", "item"))).alias("items"))
                           .repartition(min(blocks, 4 * spark.sparkContext.defaultParallelism), "block"))
    lengths = F.transform("items", lambda i: i["item"]["length"].cast("int"))
    state = (grouped.select("block", lengths.alias("lengths"), F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))
                            .alias("island"))
             .withColumn("packings", F.array().cast("array<array<int>>"))
             .repartition(min(islands * blocks, 1000), "block", "island"))
    for epoch in range(epochs):
        state = checkpointed(_epoch(state, capacity, epoch))
        arriving = state.select("block", ((F.col("island") + 1) % islands).alias("island"),
                                F.slice("packings", 1, 1).alias("elite"))
        if epoch + 1 < epochs:
            state = state.join(arriving, ["block", "island"]).withColumn("packings", F.concat("elite", "packings"))
    best = state.groupBy("block").agg(F.max_by(F.struct(F.col("packings")[0].alias("bins"), "offsets"),
                                               F.struct("fitness", "island")).alias("best"))
    packed = (grouped.join(best, "block")
              .select("block", F.inline(F.arrays_zip(F.col("items.item").alias("item"), F.col("best.bins").alias("bin"),
                                                     F.col("best.offsets").alias("offset"))))
              .select("item.*", ((F.col("block") * (4 * BLOCK_ITEMS) + F.col("bin")) * 2 + 1).alias("sequence_id"),
                      F.col("offset").cast("long").alias("offset")))
    return packed.unionByName(full.select("item.*", (F.col("number") * 2).alias("sequence_id"),
                                          F.lit(0).cast("long").alias("offset")))


def pack_documents(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 1024,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise and pack whole documents; a missing text counts as empty and
    still gives one piece, its end mark."""
    return pack(tokenised_pieces(documents, tokenizer_json, end_id, capacity, key, text),
                capacity).withColumnRenamed("key", key)
