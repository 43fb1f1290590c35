"""Near-duplicate documents: an n-gram Jaccard join over a MinHash LSH forest.

1. A text is the set of its word n-grams.  Equal texts are merged first.
2. Each tree of the forest labels a text with a few MinHash values.  Texts meet
   where their labels start alike: sorting by label puts them side by side.
   Prefixes are shortened from the full label until pairs at the wanted
   similarity meet in at least one tree with the target recall.
3. Where texts meet, each is compared with leaders instead of with all others.
   A text that resembles no leader becomes one.  Jaccard distance obeys the
   triangle inequality, so two near duplicates always link to a common leader.
4. Linked texts form groups.  Groups are verified exactly, large ones block by
   block, and only counts and one link per text leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.common import checkpointed, map_arrow, slices, texts

TREES, LABEL = 16, 5
#: Texts of a group that one task compares with as many others.
BLOCK = 512
_SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_RANDOM = np.random.default_rng(20_240_229)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = _RANDOM.integers(1, 1 << 63, TREES * LABEL, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _STEP)
    out[0] = 1
    return np.multiply.accumulate(out)


def ngrams(values: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the word n-grams of each text, end to end, and where
    each text's begin.  A text with fewer words has one, of all its words."""
    raw = np.frombuffer(b"\n".join([*values, b""]), np.uint8)
    space = _SPACES[raw]
    before = np.r_[True, space[:-1]] if len(raw) else space
    begin = np.flatnonzero(~space & before)
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(len(values), np.int64)
    after = np.r_[space[1:], True]
    size = np.flatnonzero(~space & after) - begin + 1
    inside = np.flatnonzero(~space)
    place = np.arange(len(inside)) - np.repeat(np.cumsum(size) - size, size)
    word = _mix(np.add.reduceat(_BYTE[raw[inside]] * _powers(int(size.max()))[place], np.cumsum(size) - size))
    text_end = np.cumsum([len(v) + 1 for v in values])
    last = np.searchsorted(begin, text_end)
    first = np.r_[0, last[:-1]]
    count = np.where(last > first, np.maximum(last - first - words + 1, 1), 0)
    start = np.cumsum(count) - count
    at = np.arange(count.sum()) - np.repeat(start - first, count)
    end = np.repeat(last, count)
    padded = np.r_[word, np.zeros(words, np.uint64)]
    total = np.zeros(len(at), np.uint64)
    for j, power in enumerate(_powers(words)):
        total += np.where(at + j < end, padded[at + j], np.uint64(0)) * power
    return _mix(total), start


def prefix_length(similarity: float, recall: float) -> int:
    """Shorten the full label until similar pairs meet with the target recall."""
    for length in range(LABEL, 1, -1):
        if 1 - (1 - similarity ** length) ** TREES >= recall:
            return length
    return 1


def _sketches(documents: DataFrame, words: int, prefix: int) -> DataFrame:
    """Per document: ``key``, ``text_id``, the ``prefixes`` of its labels and a
    ``sketch``, one byte of each MinHash value.  Texts without words have neither."""
    kind = documents.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            values = [t.encode("utf-8", "surrogatepass") for t in texts(batch, "text")]
            grams, start = ngrams(values, words)
            full = np.diff(np.r_[start, len(grams)]) > 0
            least = np.zeros((len(values), len(_FACTORS)), np.uint64)
            if full.any():
                for k, factor in enumerate(_FACTORS):
                    least[full, k] = np.minimum.reduceat(grams * factor, start[full])
            labels = _mix(least).reshape(len(values), TREES, LABEL)[:, :, :prefix]
            tree = np.arange(TREES, dtype=np.uint64) * _STEP
            prefixes = _mix((labels * _powers(prefix + 1)[1:]).sum(2, dtype=np.uint64) + tree).view(np.int64)
            sketch = (_mix(least) >> np.uint64(40)).astype(np.uint8)
            ids = [_text_id(v) for v in values]
            yield pa.RecordBatch.from_arrays([
                batch.column("key"), pa.array(ids, pa.int64()),
                pa.array([p if f else None for p, f in zip(prefixes, full, strict=True)], pa.list_(pa.int64())),
                pa.array([s.tobytes() for s in sketch], pa.binary())], ["key", "text_id", "prefixes", "sketch"])

    return map_arrow(documents, run, f"key {kind}, text_id bigint, prefixes array<bigint>, sketch binary")


def _links_to_leaders(met: DataFrame, similarity: float) -> DataFrame:
    """From texts sorted by ``prefix``, links (``a``, ``b``) to leaders of the same prefix."""
    joins = 2 * similarity - 1  # as alike as this to a leader: no need for a new one
    reach = max(similarity + joins - 1, 0.2)  # the least likeness of a near duplicate of such a text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, leaders, names, part = None, np.empty((0, 0), np.uint8), [], np.zeros(0, np.int64)
        for batch in batches:
            a, b = [], []
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8)
            sketches = sketches.reshape(batch.num_rows, -1)
            for i, (prefix, name) in enumerate(zip(batch.column("prefix").to_pylist(),
                                                   batch.column("text_id").to_pylist(), strict=True)):
                if prefix != current:
                    current, leaders, names, part = prefix, sketches[i:i + 1], [name], np.zeros(1, np.int64)
                    continue
                alike = (leaders == sketches[i]).mean(1)
                near = np.flatnonzero(alike >= reach)
                # One link for each set of leaders that are not connected yet.
                parts, one_of_each = np.unique(part[near], return_index=True)
                for j in near[one_of_each].tolist():
                    a.append(name)
                    b.append(names[j])
                own = parts[0] if len(parts) else part.max() + 1
                part[np.isin(part, parts)] = own
                if alike.max() < joins:
                    leaders, names, part = np.vstack([leaders, sketches[i]]), [*names, name], np.append(part, own)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return map_arrow(met.select("prefix", "text_id", "sketch"), run, "a bigint, b bigint")


def _one_leader_each(links: DataFrame) -> DataFrame:
    """The same connections with fewer links.  A text meets a leader in every tree;
    it keeps the link (``a``, ``b``) to the smallest, and its other leaders are linked
    to that one.  Texts of a group share their leaders, so most of those are equal."""
    leaders = links.where("a != b").groupBy("a").agg(F.collect_set("b").alias("leaders"))
    first = F.array_min("leaders")
    ends = F.transform("leaders", lambda b: F.when(b == first, F.col("a")).otherwise(b))
    return leaders.select(F.explode(ends).alias("a"), first.alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every end of ``links`` (``a``, ``b``) with the smallest one it is
    connected to: columns ``node`` and ``label``.

    Labels spread along links, then each node takes over its label's label, so
    long chains take few rounds.  Every round is written to the checkpoint folder.
    """
    both = links.where("a != b").select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                                         F.struct(F.col("b").alias("node"), F.col("a").alias("other")))))
    both = checkpointed(both.distinct())
    labels = checkpointed(both.groupBy("node").agg(F.min("other").alias("other"))
                          .select("node", F.least("node", "other").alias("label")))
    while True:
        offers = (both.join(labels.withColumnsRenamed({"node": "other"}), "other")
                  .groupBy("node").agg(F.min("label").alias("offer")))
        near = labels.join(offers, "node").select("node", "label", F.least("label", "offer").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("jump"))
        step = checkpointed(near.join(jump, "next", "left").select(
            "node", F.least("next", F.coalesce("jump", "next")).alias("next"), "label"))
        labels = step.select("node", F.col("next").alias("label"))
        if step.where("next != label").isEmpty():
            return labels


def _text_id(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def _connected(linked: np.ndarray) -> np.ndarray:
    """The first text that each text is connected to, from a matrix of links."""
    label = np.arange(len(linked))
    while True:
        best = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(1))
        if (best == label).all():
            return label
        label = best


def _verified(rows: DataFrame, words: int, similarity: float) -> DataFrame:
    """Compare all texts of a group: for each, to how many documents it has
    ``links``, and an ``other`` text that it is connected to.  There is one such
    connection per text, and a few between the parts of different blocks."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            values = [t.encode("utf-8", "surrogatepass") for t in texts(batch, "text")]
            # A repeated key also brings other texts; only the wanted one stays.
            wanted = [_text_id(v) == i for v, i in zip(values, batch.column("text_id").to_pylist(), strict=True)]
            batch = batch.filter(pa.array(wanted, pa.bool_()))
            if not batch.num_rows:
                continue
            found, start = ngrams([v for v, w in zip(values, wanted, strict=True) if w], words)
            sets = [np.unique(g).tobytes() for g in np.split(found, start[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("label", "text_id", "copies", "blocks")),
                                              pa.array(sets, pa.binary())],
                                             ["label", "text_id", "copies", "blocks", "grams"])

    def compare(table: pa.Table) -> pa.Table:
        row, column = table.column("row")[0].as_py(), table.column("column")[0].as_py()
        names, once = np.unique(table.column("text_id").to_numpy(), return_index=True)  # repeated rows come once
        table = table.take(pa.array(once))
        sets = [np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()]
        copies = np.array(table.column("copies").to_pylist(), np.int64)
        block = np.array(table.column("block").to_pylist())
        size = np.array([len(s) for s in sets])
        shared = np.zeros((len(sets), len(sets)), np.float32)
        owner = np.repeat(np.arange(len(sets)), size)
        values, number = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(number, kind="stable")
        for low in range(0, len(values), 4096):  # n-grams by n-grams, as a matrix of texts and n-grams
            part = order[slice(*np.searchsorted(number[order], [low, low + 4096]))]
            holds = np.zeros((len(sets), 4096), np.float32)
            holds[owner[part], number[part] - low] = 1
            holds = holds[:, holds.sum(0) > 1]
            shared += holds @ holds.T
        linked = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-3
        np.fill_diagonal(linked, False)
        inside = block[:, None] == block[None, :]
        part = _connected(linked & inside)
        if row == column:
            return pa.table({"text_id": names, "links": linked @ copies, "other": names[part]})
        # Pairs inside a block have a task of their own; of those across, one for each two parts that they connect.
        linked &= ~inside
        between = np.zeros(linked.shape, bool)
        a, b = np.nonzero(linked)
        between[part[a], part[b]] = True
        a, b = np.nonzero(between)
        return pa.table({"text_id": np.r_[names, names[a]], "links": np.r_[linked @ copies, np.zeros(len(a), np.int64)],
                         "other": np.r_[names, names[b]]})

    rows = map_arrow(rows.select("label", "text_id", "copies", "blocks", "text"), grams, "label bigint, text_id bigint, copies bigint, blocks int, grams binary")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("pair", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("row"), F.greatest("block", other).alias("column")))))
    rows = rows.select("label", "pair.*", "block", "text_id", "copies", "grams")
    return rows.groupBy("label", "row", "column").applyInArrow(compare, "text_id bigint, links bigint, other bigint")


def near_duplicate_classes(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                           similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: ``key``, ``class_id`` and ``n_links``.

    Documents belong to one class if a chain of links connects them; a link
    joins two documents whose sets of ``words``-grams have at least this Jaccard
    ``similarity``.  ``class_id`` is the smallest key in the class, and
    ``n_links`` how many other documents the document is linked to, copies
    included.  Words are split at ASCII white space.  A text without words, or
    a missing one, is linked only to equal texts.  Repeated keys are kept.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sketches = checkpointed(_sketches(rows, words, prefix_length(similarity, recall)))
    distinct = sketches.groupBy("text_id").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("key"),
                                               F.first("prefixes").alias("prefixes"), F.first("sketch").alias("sketch"))
    distinct = checkpointed(distinct)
    spots = distinct.select("text_id", "sketch", F.explode("prefixes").alias("prefix"))
    met = spots.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("prefix"))).where("n > 1")
    groups = connected_components(_one_leader_each(_links_to_leaders(met, similarity)))
    sizes = groups.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "label").withColumnRenamed("node", "text_id")
    members = checkpointed(members.join(distinct.select("text_id", "copies", "key"), "text_id"))
    # One document of each text stands for its copies.
    chosen = members.select("label", "text_id", "copies", "blocks", "key")
    whole = rows.join(chosen, rows["key"].eqNullSafe(chosen["key"])).drop("key")
    verified = checkpointed(_verified(whole, words, similarity))
    classes = connected_components(verified.select(F.col("text_id").alias("a"), F.col("other").alias("b")))
    links = verified.groupBy("text_id").agg(F.sum("links").alias("links"))
    found = (distinct.select("text_id", "copies", "key").join(links, "text_id", "left")
             .join(classes.withColumnsRenamed({"node": "text_id"}), "text_id", "left")
             .withColumn("label", F.coalesce("label", "text_id")))
    first = found.groupBy("label").agg(F.min("key").alias("class_id"))
    found = found.join(first, "label").select("text_id", "class_id",
                                              (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("key", "text_id").join(found, "text_id").select(F.col("key").alias(key), "class_id", "n_links")
