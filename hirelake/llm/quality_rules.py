"""Quality rules: text statistics and decision lists learned from them.

Everything here is built from Spark's own column functions.  A decision list
is found by sequential covering: a rule grows condition by condition, each a
threshold on one statistic, until it covers hardly any good text; conditions
that do not help on rows set aside are pruned; covered rows go, and the next
rule is learned from the rest.  The list becomes one ordered CASE expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.common import checkpointed

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Statistics that rules may test, all free of the text's length but the first.
STATISTICS = ("n_words", "mean_word", "symbol_share", "capital_share", "mark_share", "repeat_share",
              "dup_line_share")


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Word statistics of every whole text: ``key``, the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, and
    the shares named in ``STATISTICS``.

    Words are runs of anything but ASCII white space.  ``n_repeat_words``
    counts words inside three-word windows that occur twice or more in the
    text, first occurrences included.  A missing text has no words; shares of
    nothing are 0.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select(
        "key", F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.translate(line, _SPACE, "") != "").alias("lines"),
        (F.length("text") - _without(F.col("text"), _SPACE)).cast("long").alias("word_chars"),
        _without(F.col("text"), _SYMBOLS).cast("long").alias("n_symbols"),
        _without(F.col("text"), _CAPITALS).alias("capitals"), _without(F.col("text"), "!?.,;:").alias("marks"))
    n = F.size("words")
    rows = rows.select(
        "*", F.when(n < 3, F.array().cast("array<bigint>"))
        .otherwise(F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
            F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))).alias("windows"))
    # Windows with their places, sorted so that equal ones are neighbours; only where any repeat.
    rows = rows.select("*", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("sorted"))
    repeated = F.filter("sorted", lambda w, j: F.coalesce(F.get("sorted", j - 1)["h"] == w["h"], F.lit(False))
                        | F.coalesce(F.get("sorted", j + 1)["h"] == w["h"], F.lit(False)))
    covered = F.aggregate(
        F.array_sort(F.transform(repeated, lambda w: w["i"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])
    rows = rows.select(
        "key", n.cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), "capitals", "marks")
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    return rows.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("word_chars", "n_words").alias("mean_word"), share("n_symbols", "n_words").alias("symbol_share"),
        share("capitals", "word_chars").alias("capital_share"), share("marks", "n_words").alias("mark_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"), share("n_dup_lines", "n_lines").alias("dup_line_share"))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def rejected(rules: list[Rule]) -> Column:
    """The ordered list as one conditional expression: true where a rule holds."""
    column = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        column = column.when(_holds(rule), F.lit(True))
    return column.otherwise(F.lit(False))


def learn_rules(rows: DataFrame, statistics: tuple[str, ...] = STATISTICS, bins: int = 32, max_rules: int = 12,
                max_conditions: int = 4, min_precision: float = 0.98, min_rows: int = 5) -> list[Rule]:
    """Learn an ordered list of rules that pick out bad text.

    ``rows`` has the statistics and ``label`` (1 good, 0 bad); rows without a
    label are ignored.  Thresholds are quantiles of each statistic.  Two thirds
    of the rows grow the rules, one third prunes them.  A rule is kept if it
    covers ``min_rows`` bad rows and at least ``min_precision`` of what it
    covers is bad, on all rows.  A rule gets pruned conditions back where that
    makes it more precise; if none of its forms will do, learning goes on with
    rules that begin otherwise.  Only counts per statistic and bin reach the
    driver.
    """
    rows = rows.where(F.col("label").isNotNull()).select(
        *[F.col(s).cast("double").alias(s) for s in statistics], (F.col("label") == 0).cast("long").alias("bad"),
        (F.pmod(F.xxhash64(*statistics), F.lit(3)) == 0).alias("aside"))
    rows = checkpointed(rows)
    quantiles = rows.agg(*[F.percentile_approx(s, [i / bins for i in range(1, bins)], 10_000).alias(s)
                           for s in statistics]).first()
    cuts = {s: sorted(set(quantiles[s] or [])) for s in statistics}
    binned = rows.withColumn("bins", F.array(*[
        F.struct(F.lit(i).alias("statistic"), sum((F.col(s) > t).cast("int") for t in cuts[s]).alias("bin")
                 if cuts[s] else F.lit(0).alias("bin")) for i, s in enumerate(statistics)]))
    binned = checkpointed(binned)
    rules: list[Rule] = []
    failed: set[Condition] = set()  # first conditions of rules that were given up
    while len(rules) < max_rules and len(failed) < max_rules:
        left = binned.where(~rejected(rules))
        rule = _grow(left.where(~F.col("aside")), statistics, cuts, max_conditions, failed)
        if not rule:
            break
        forms = [rule[:k] for k in range(len(_prune(left, rule)), len(rule) + 1)]
        found = left.agg(*[F.struct(F.sum(F.when(_holds(f), F.col("bad"))).alias("bad"),
                                    F.count(F.when(_holds(f), 1)).alias("covered")) for f in forms]).first()
        precision = {f: n["bad"] / n["covered"] for f, n in zip(forms, found, strict=True)
                     if n["covered"] and n["bad"] >= min_rows}
        best = max(precision, key=precision.__getitem__, default=None)  # the shortest of equally good ones
        if best and precision[best] >= min_precision:
            rules.append(best)
        else:
            failed.add(rule[0])
    return rules


def _grow(rows: DataFrame, statistics: tuple[str, ...], cuts: dict[str, list[float]], most: int,
          failed: set[Condition]) -> Rule:
    """Add the condition with the highest information gain until only bad rows are
    covered, beginning with none of the ``failed`` ones."""
    rule: Rule = ()
    while len(rule) < most:
        counts = (rows.where(_holds(rule)).select("bad", F.inline("bins")).groupBy("statistic", "bin")
                  .agg(F.sum("bad"), F.count(F.lit(1))).collect())
        by_bin = {(s, b): (bad, n) for s, b, bad, n in counts}
        bad, n = (sum(v[k] for (s, _), v in by_bin.items() if s == 0) for k in (0, 1))
        if not bad or bad == n:
            break
        best, gain = None, 1e-9
        for i, name in enumerate(statistics):
            low_bad = low_n = 0
            for b, threshold in enumerate(cuts[name]):
                more = by_bin.get((i, b), (0, 0))
                low_bad, low_n = low_bad + more[0], low_n + more[1]
                for above, p, t in ((False, low_bad, low_n), (True, bad - low_bad, n - low_n)):
                    condition = Condition(name, above, threshold)
                    if p and p * (math.log2(p / t) - math.log2(bad / n)) > gain and (rule or condition not in failed):
                        best = condition
                        gain = p * (math.log2(p / t) - math.log2(bad / n))
        if best is None:
            break
        rule += (best,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The shortest start of the rule that does best on the rows set aside."""
    worth = rows.where("aside").agg(*[
        F.coalesce(F.sum(F.when(_holds(rule[:k]), 2 * F.col("bad") - 1)), F.lit(0))
        / (F.sum(_holds(rule[:k]).cast("int")) + 1) for k in range(1, len(rule) + 1)]).first()
    values = [v if v is not None else 0.0 for v in worth]
    return rule[:values.index(max(values)) + 1]
