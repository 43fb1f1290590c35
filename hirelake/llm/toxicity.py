"""Toxic spans and document scores from a linear-chain conditional random field.

Every white-space-separated token is clean or toxic.  A token's own evidence
comes from learned weights of its word and its word beginnings (so unseen
endings of a known stem still count); learned transition weights tie
neighbouring tokens.  Forward and backward passes give each token's exact
marginal probability.  A document's score is the calibrated highest marginal.

Labels are given per document only.  The fit first marks tokens: in documents
labelled toxic, those whose word or word beginning occurs in many toxic and
hardly any clean documents and explains labels that no other word explains.  The field is then trained on these token labels.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.common import fit_logistic, logistic, map_arrow, slices, texts

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: Lengths of the word beginnings that serve as features.
PREFIXES = (4, 5, 6)
#: Tokens a worker remembers the evidence of.
_REMEMBERED = 300_000
_BLOCK = 256


def features(token: str) -> list[str]:
    word = _EDGES.sub("", token).lower()
    return [word + "$"] + [word[:n] for n in PREFIXES if len(word) >= n] if word else []


def chain_ratios(odds: np.ndarray, first: np.ndarray, move: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Forward messages of many two-state chains laid end to end, as the ratio
    of state 1 to state 0 after each token.

    ``odds`` is each token's evidence for state 1, ``first`` marks where chains
    start, ``move[i, j]`` weighs going from state i to j.  The tokens are cut
    into equal blocks: all blocks advance together, once to find what each does
    to any incoming message, once with the true incoming message.
    """
    n = len(odds)
    if not n:
        return np.zeros(0)
    blocks = -(-n // _BLOCK)
    e = np.ones(blocks * _BLOCK)
    e[:n] = odds
    new = np.zeros(blocks * _BLOCK, bool)
    new[:n] = first
    e, new = np.ascontiguousarray(e.reshape(blocks, _BLOCK).T), np.ascontiguousarray(new.reshape(blocks, _BLOCK).T)
    # Row vectors (state 0, state 1) for an incoming (1, 0) and (0, 1).
    a0, a1 = np.ones(blocks), np.zeros(blocks)
    b0, b1 = np.zeros(blocks), np.ones(blocks)
    for j in range(_BLOCK):
        sa, sb = a0 + a1, b0 + b1
        a0, a1 = (np.where(new[j], start[0] * sa, a0 * move[0, 0] + a1 * move[1, 0]),
                  e[j] * np.where(new[j], start[1] * sa, a0 * move[0, 1] + a1 * move[1, 1]))
        b0, b1 = (np.where(new[j], start[0] * sb, b0 * move[0, 0] + b1 * move[1, 0]),
                  e[j] * np.where(new[j], start[1] * sb, b0 * move[0, 1] + b1 * move[1, 1]))
        scale = a0 + a1 + b0 + b1
        a0, a1, b0, b1 = a0 / scale, a1 / scale, b0 / scale, b1 / scale
    come0, come1 = np.ones(blocks), np.zeros(blocks)
    p, q = 1.0, 0.0
    for k, (w, x, y, z) in enumerate(zip(a0.tolist(), a1.tolist(), b0.tolist(), b1.tolist(), strict=True)):
        come0[k], come1[k] = p, q
        p, q = p * w + q * y, p * x + q * z
        p, q = p / (p + q), q / (p + q)
    out = np.empty_like(e)
    for j in range(_BLOCK):
        s = come0 + come1
        come0, come1 = (np.where(new[j], start[0] * s, come0 * move[0, 0] + come1 * move[1, 0]),
                        e[j] * np.where(new[j], start[1] * s, come0 * move[0, 1] + come1 * move[1, 1]))
        s = come0 + come1
        come0, come1 = come0 / s, come1 / s
        out[j] = come1 / np.maximum(come0, 1e-300)
    return out.T.reshape(-1)[:n]


def _messages(odds, first, move, start):
    last = np.append(first[1:], True)
    forward = chain_ratios(odds, first, move, start)
    backward = chain_ratios(odds[::-1], last[::-1], move.T, np.ones(2))[::-1]
    return forward, backward, last


def marginals(odds: np.ndarray, first: np.ndarray, move: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Probability that each token is toxic, given its whole document."""
    forward, backward, _ = _messages(odds, first, move, start)
    ratio = forward * backward / odds
    return ratio / (1 + ratio)


@dataclass
class ToxicSpanModel:
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0
    move: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    start: np.ndarray = field(default_factory=lambda: np.ones(2))
    scale: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0]))

    def odds(self, token: str) -> float:
        return float(np.exp(np.clip(self.bias + sum(self.weights.get(f, 0.0) for f in features(token)), -20, 20)))


class _Odds(dict):
    def __init__(self, model: ToxicSpanModel):
        super().__init__()
        self.model = model

    def __missing__(self, token: str) -> float:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[token] = self.model.odds(token)
        return value


def _bounds(split: list) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts, and which tokens start one."""
    ends = np.cumsum([len(s) for s in split], dtype=np.int64)
    starts = ends - [len(s) for s in split] if split else ends
    first = np.zeros(int(ends[-1]) if len(ends) else 0, bool)
    first[starts[starts < ends]] = True
    return starts, first


def _tokens(documents: list[str]) -> tuple[list[list[str]], np.ndarray, np.ndarray]:
    """Tokens of each text, where each text starts, and which tokens start one."""
    split = [t.split() for t in documents]
    return split, *_bounds(split)


def _peak(p: np.ndarray, starts: np.ndarray, split: list[list[str]]) -> np.ndarray:
    """Log-odds of the most toxic token of each text; that of an empty text is the lowest."""
    peak = np.full(len(split), 1e-9)
    full = np.array([len(s) > 0 for s in split], bool)
    if full.any():
        peak[full] = np.maximum.reduceat(p, starts[full])
    peak = np.clip(peak, 1e-9, 1 - 1e-9)
    return np.log(peak / (1 - peak))


def _explain(holders: dict[str, set[int]], least: int) -> set[str]:
    """Features that explain why documents are toxic: again and again the one
    that most unexplained documents hold, while that is at least ``least``.
    Words that copies of one toxic document merely share are thus left out."""
    order = [(-len(d), -len(f), f) for f, d in holders.items()]
    heapq.heapify(order)
    explained: set[int] = set()
    chosen: set[str] = set()
    while order:
        was, length, f = heapq.heappop(order)
        now = len(holders[f] - explained)
        if now < least:
            continue
        if now < -was:
            heapq.heappush(order, (-now, length, f))
            continue
        chosen.add(f)
        explained |= holders[f]
    return chosen


def fit(training: DataFrame, epochs: int = 12, min_documents: int = 3, min_lift: float = 20.0,
        ridge: float = 1e-3) -> ToxicSpanModel:
    """Train on ``training`` (columns ``text`` and ``label``, 1 for toxic).

    The rows are fitted on the driver, so pass a bounded sample.  A feature
    marks a token as toxic if at least ``min_documents`` toxic documents hold
    it, ``min_lift`` times their share among clean ones.  Without toxic or
    clean rows the model finds every text clean.
    """
    rows = training.where(F.col("label").isNotNull()).toArrow()
    labels = np.array(rows.column("label").to_pylist(), dtype=np.int64)
    model = ToxicSpanModel()
    if not 0 < labels.sum() < len(labels):
        return model
    # Only numbers are kept of the tokens: strings would take many times the memory.
    number: dict[str, int] = {}
    split = [np.fromiter((number.setdefault(w, len(number)) for w in (t.as_py() or "").split()), np.int64)
             for t in rows.column("text")]
    del rows
    starts, first = _bounds(split)
    ids = np.concatenate(split)
    of_word = [features(w) for w in number]
    # In how many clean documents each feature occurs, and in which toxic ones.
    clean, toxic = (labels == 0).sum(), (labels == 1).sum()
    seen, holders = Counter(), defaultdict(set)
    for d, (s, label) in enumerate(zip(split, labels.tolist(), strict=True)):
        own = {f for w in np.unique(s).tolist() for f in of_word[w]}
        seen.update(own)
        if label:
            for f in own:
                holders[f].add(d)
    kept = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= min_documents))}
    telling = _explain({f: d for f, d in holders.items() if len(d) >= min_documents
                        and len(d) / toxic >= min_lift * (seen[f] - len(d) + 0.5) / clean}, min_documents)
    marked = np.array([any(f in telling for f in own) for own in of_word], bool)
    document_label = np.repeat(labels, [len(s) for s in split]).astype(bool)
    y = marked[ids] & document_label
    word_at = np.array([w for w, own in enumerate(of_word) for f in own if f in kept], np.int64)
    feature_at = np.array([kept[f] for own in of_word for f in own if f in kept], np.int64)

    weights, bias, moves = np.zeros(len(kept)), -4.0, np.zeros((2, 2))
    start = np.ones(2)
    grown = [np.full(len(kept), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    pair_first = ~first[1:]
    observed = np.array([[np.sum(pair_first & (y[:-1] == i) & (y[1:] == j)) for j in (0, 1)] for i in (0, 1)])
    for _ in range(epochs):
        word_score = bias + np.bincount(word_at, weights[feature_at], len(number))
        odds = np.exp(np.clip(word_score, -20, 20))[ids]
        move = np.exp(moves)
        forward, backward, _ = _messages(odds, first, move, start)
        ratio = forward * backward / odds
        miss = y - ratio / (1 + ratio)
        f, g = forward[:-1][pair_first], backward[1:][pair_first]
        cells = np.array([np.full(len(f), move[0, 0]), move[0, 1] * g, move[1, 0] * f, move[1, 1] * f * g])
        expected = (cells / cells.sum(0)).sum(1).reshape(2, 2)
        by_word = np.bincount(ids, miss, len(number))
        steps = (np.bincount(feature_at, by_word[word_at], len(kept)) - ridge * weights, miss.sum(),
                 observed - expected - ridge * moves)
        grown = [s + np.square(step) for s, step in zip(grown, steps, strict=True)]
        weights, bias, moves = (v + 2.5 * step / np.sqrt(s)
                                for v, step, s in zip((weights, bias, moves), steps, grown, strict=True))
        moves = np.clip(moves - moves[0, 0], -6, 6)
    model.weights = {f: float(weights[i]) for f, i in kept.items() if abs(weights[i]) > 1e-3}
    model.bias, model.move, model.start = float(bias), np.exp(moves), start
    odds = np.array([model.odds(w) for w in number])[ids]
    peak = _peak(marginals(odds, first, model.move, start), starts, split)
    model.scale = fit_logistic(peak[:, None], labels)
    return model


def score(documents: DataFrame, model: ToxicSpanModel, key: str = "doc_id", text: str = "text",
          min_marginal: float = 0.5) -> DataFrame:
    """Score every text: columns ``key``, ``score`` (0 to 1) and ``spans``.

    ``spans`` lists the tokens whose marginal reaches ``min_marginal`` as
    (start, end, marginal), offsets in code points.  A missing text counts as
    empty; an empty text has the lowest score and no spans.  Rows keep their
    number and keys, repeated or missing ones included.
    """
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds_of = _Odds(model)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("marginal", pa.float64())]))
        for batch in slices(batches, "text"):
            values = texts(batch, "text")
            split, starts, first = _tokens(values)
            odds = np.fromiter((odds_of[w] for s in split for w in s), np.float64, len(first))
            p = marginals(odds, first, model.move, model.start)
            spans: list[list[dict]] = [[] for _ in values]
            hits = np.flatnonzero(p >= min_marginal)
            owner = np.searchsorted(starts, hits, side="right") - 1
            for d in np.unique(owner).tolist():
                wanted = dict(zip((hits[owner == d] - starts[d]).tolist(), p[hits[owner == d]].tolist(), strict=True))
                at = 0
                for i, word in enumerate(split[d]):
                    at = values[d].index(word, at)
                    if i in wanted:
                        spans[d].append({"start": at, "end": at + len(word), "marginal": wanted[i]})
                    at += len(word)
            result = logistic(_peak(p, starts, split)[:, None], model.scale)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(result), pa.array(spans, span)],
                                             ["key", "score", "spans"])

    return map_arrow(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), run,
                     f"key {kind}, score double, spans array<struct<start: bigint, end: bigint, marginal: double>>"
                     ).withColumnRenamed("key", key)
