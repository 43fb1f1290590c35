"""Document fingerprints that show what changed between two versions.

A text is a set of passage digests: its paragraphs (lines), long ones cut into
passages of a few words' length.
A fingerprint is an invertible Bloom lookup table of them.  Every digest is
added to three of its cells; a cell keeps how many it got, their exclusive or,
and that of their check sums.  Subtracting two tables cancels all passages that
both texts have.  Peeling then recovers the others: a cell that holds a single
digest reveals it, taking it out of its other cells may leave single ones
there, and so on.

A table recovers about as many digests as two thirds of its cells.  So digests
are first dealt into shards of a few each, by hash, and a shard that can't be
peeled is tried again with a larger table.  Everything is built from Spark's
own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters in a passage, digests in a shard, and cells of the tables tried in turn.
PASSAGE, SHARD_DIGESTS, TABLES = 64, 2, (12, 39, 120, 561)
_LEAST = -(1 << 63)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def passage_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's passages; none for a missing text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^\n]{{1,{PASSAGE}}}"), F.lit(0)),
                                        lambda p: F.xxhash64(p)))


def _by_thirds(cells: int, third: Callable[[int, Callable[[Column, Column], Column]], Column]) -> Column:
    """A table made of three parts; each takes a digest once, by other bits of it."""
    size = cells // 3

    def placed(part: int) -> Callable[[Column, Column], Column]:
        return lambda digest, cell: F.pmod(F.shiftrightunsigned(digest, 20 * part), F.lit(size)) == cell

    return F.concat(*[third(part, placed(part)) for part in range(3)])


def _empty() -> Column:
    return F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("digests"), F.lit(0).cast("long").alias("checks"))


def _add(cell: Column, digest: Column, sign: Column | int) -> Column:
    return F.struct((cell["n"] + sign).alias("n"), cell["digests"].bitwiseXOR(digest).alias("digests"),
                    cell["checks"].bitwiseXOR(F.xxhash64(digest)).alias("checks"))


def table(digests: Column, cells: int = TABLES[0]) -> Column:
    """The lookup table of a set of digests."""
    return _by_thirds(cells, lambda part, here: F.transform(
        F.sequence(F.lit(0), F.lit(cells // 3 - 1)), lambda j: F.aggregate(
            digests, _empty(), lambda c, d: F.when(here(d, j), _add(c, d, 1)).otherwise(c))))


def combine(a: Column, b: Column, sign: int) -> Column:
    """The table of both sets (``sign`` 1), or what is left of ``a`` without ``b`` (-1)."""
    return F.zip_with(a, b, lambda x, y: F.struct(
        (x["n"] + sign * y["n"]).alias("n"), x["digests"].bitwiseXOR(y["digests"]).alias("digests"),
        x["checks"].bitwiseXOR(y["checks"]).alias("checks")))


def _blank(cells: Column) -> Column:
    return F.forall(cells, lambda c: (c["n"] == 0) & (c["digests"] == 0) & (c["checks"] == 0))


def _single(c: Column) -> Column:
    return (F.abs(c["n"]) == 1) & (F.xxhash64(c["digests"]) == c["checks"])


def _revealed(cells: Column) -> Column:
    """Digests that stand alone in a cell, each once, as (digest, n)."""
    return F.array_distinct(F.transform(F.filter(cells, _single), lambda c: F.struct(
        c["digests"].alias("digest"), c["n"].alias("n"))))


def _first_layer(difference: Column, cells: int) -> Column:
    """As :func:`peel`, when every digest stands alone in some cell already.
    The first third of the table holds each digest once, which tells whether
    all were found."""
    def all_found(found: Column) -> Column:
        checks = F.aggregate(found, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(F.xxhash64(d["digest"])))
        return F.when(checks == F.aggregate(F.slice(difference, 1, cells // 3), F.lit(0).cast("long"),
                                            lambda a, c: a.bitwiseXOR(c["checks"])), found)

    return let(_revealed(difference), all_found)


def peel(difference: Column, cells: int) -> Column:
    """Digests recovered from a subtracted table, as (digest, n): n is 1 for one
    that only the first set has, -1 for the second.  Null if some stay hidden."""
    found = "array<struct<digest: bigint, n: int>>"

    def step(state: Column, _: Column) -> Column:
        return F.when(state["done"], state).otherwise(let(_revealed(state["cells"]), lambda new: F.struct(
            _by_thirds(cells, lambda part, here: F.transform(
                F.slice(state["cells"], part * (cells // 3) + 1, cells // 3), lambda c, j: F.aggregate(
                    new, c, lambda at, d: F.when(here(d["digest"], j), _add(at, d["digest"], -d["n"])).otherwise(at))))
            .alias("cells"),
            F.concat(state["found"], new).alias("found"), (F.size(new) == 0).alias("done"))))

    start = F.struct(difference.alias("cells"), F.array().cast(found).alias("found"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(cells)), start, step,
                       lambda s: F.when(_blank(s["cells"]), s["found"]))


def recovered(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """What differs between digest sets ``a`` and ``b``, whose first tables are
    given.  Larger tables are built only if peeling failed; should even the
    largest fail, the sets themselves are compared."""
    def attempt(table_a: Column, table_b: Column, cells: int) -> Column:
        return let(combine(table_a, table_b, -1), lambda c: F.coalesce(_first_layer(c, cells), peel(c, cells)))

    tries = [attempt(table_a, table_b, TABLES[0])]
    tries += [attempt(table(a, cells), table(b, cells), cells) for cells in TABLES[1:]]
    plain = F.concat(
        F.transform(F.array_except(a, b), lambda d: F.struct(d.alias("digest"), F.lit(1).alias("n"))),
        F.transform(F.array_except(b, a), lambda d: F.struct(d.alias("digest"), F.lit(-1).alias("n"))))
    nothing = F.array().cast("array<struct<digest: bigint, n: int>>")
    return F.when(table_a == table_b, nothing).otherwise(F.coalesce(*tries, plain))


def _deal(digests: Column, ways: Column, salt: int) -> Column:
    """Deal digests into so many shards."""
    return F.transform(F.sequence(F.lit(0), ways - 1), lambda i: F.filter(
        digests, lambda d: F.pmod(F.shiftrightunsigned(d, salt), ways) == i))


def fingerprint_versions(documents: DataFrame, versions: list[str], key: str = "doc_id") -> DataFrame:
    """Fingerprint several texts of each row and compare the first with the others.

    Adds ``fingerprints`` (a string for each version: its table in hexadecimal,
    which depends on the text alone), ``changes`` (for each later version the
    recovered digests that differ from the first) and ``likeness`` (for each
    later version, the shared part of all passages, 0 to 1).  Missing and empty
    texts have no passages; two such texts are alike.
    """
    names = [f"v{i}" for i in range(len(versions))]
    kept = [F.col(c) for c in documents.columns if c not in versions]
    rows = documents.select(*kept, F.struct(*[passage_digests(F.col(v)).alias(n)
                                              for v, n in zip(versions, names, strict=True)]).alias("_sets"))
    most = F.greatest(*[F.size(F.col("_sets")[n]) for n in names])
    # Two rounds of dealing keep the work near the number of digests.
    rows = rows.withColumn("_ways", F.greatest(F.lit(1), F.ceil(F.sqrt(most / SHARD_DIGESTS))).cast("int"))
    dealt = [F.flatten(F.transform(_deal(F.col("_sets")[n], F.col("_ways"), 7),
                                   lambda part: _deal(part, F.col("_ways"), 33))).alias(n) for n in names]
    rows = rows.withColumn("_shards", F.arrays_zip(*dealt))
    rows = rows.withColumn("_shards", F.transform("_shards", lambda s: F.struct(
        *[s[n].alias(n) for n in names], *[table(s[n]).alias(f"t{n}") for n in names])))

    def change(n: str) -> Column:
        return F.flatten(F.transform("_shards", lambda s: recovered(s["v0"], s[n], s["tv0"], s[f"t{n}"])))

    rows = rows.select(*kept, "_sets", F.array(*[F.array_join(F.transform(t, lambda c: F.concat_ws(
        ".", F.hex(c["n"]), F.hex(c["digests"]), F.hex(c["checks"].bitwiseAND(0xFFFF)))), "-") for t in (table(F.col("_sets")[n]) for n in names)])
        .alias("fingerprints"), F.array(*map(change, names[1:])).alias("changes"))
    alike = []
    for i, n in enumerate(names[1:]):
        both = F.size(F.col("_sets")["v0"]) + F.size(F.col("_sets")[n])
        changed = F.size(F.get("changes", F.lit(i)))
        alike.append(F.when(both == 0, F.lit(1.0)).otherwise((both - changed) / (both + changed)))
    return rows.withColumn("likeness", F.array(*alike)).drop("_sets")


def with_next_text(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``text`` and ``next_text``: the text of the row with the
    next higher key; after the last comes the first.

    Rows are dealt into key ranges and looked at range by range; the first row
    of each range is copied to the end of the range before.  Rows with the same
    key follow each other by text; those without a key come first.
    """
    spark = documents.sparkSession
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key).cast("long"), F.lit(_LEAST))
    bounds = documents.select(order.alias("k")).agg(
        F.min("k"), F.percentile_approx("k", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()
    starts = sorted({bounds[0], *(bounds[1] or [])} - {None}) or [0]
    starts_column = F.from_json(F.lit(str(starts)), "array<bigint>")
    # Binary search for the last range that starts at or before the key.
    steps = [1 << b for b in reversed(range(len(starts).bit_length()))]
    at = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda i, s: F.when(
        F.get(starts_column, i + s - 1) <= F.col("k"), i + s).otherwise(i)) - 1
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), order.alias("k"))
    rows = rows.withColumn("range", at)
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("copy"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(len(starts))).alias("range"), F.lit(True).alias("copy"))
    rows = rows.select("key", "text", "k", F.inline(
        F.when(F.get(starts_column, F.col("range")) == F.col("k"), F.array(own, before)).otherwise(F.array(own))))
    following = F.lead("text").over(Window.partitionBy("range").orderBy("copy", "k", "text"))
    return (rows.withColumn("next_text", following).where(~F.col("copy"))
            .select(F.col("key").alias(key), F.col("text").alias(text), "next_text"))
