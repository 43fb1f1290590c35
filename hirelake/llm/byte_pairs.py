"""Byte-level BPE encoding and decoding.

A piece of text is encoded in linear time.  An Aho-Corasick automaton finds
every vocabulary entry in it; the encoder takes the longest entry that starts
at its position and goes back to a shorter one when the entry can't stand next
to the one before it.  Two entries are compatible when merging pairs in rank
order never joins them.  That test is memoised per pair, so the result equals
that of the usual pair merging.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelake.llm.common import kept_by_worker, map_arrow, slices, texts

#: How a text is split before its pieces are encoded.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_RUN = re.compile(r"\s\s")
#: Distinct words a worker remembers the ids of.
REMEMBERED = 300_000


def read_ranks(rank_file: bytes) -> list[bytes]:
    """Vocabulary entries in rank order, from the lines of a rank file."""
    pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer.  Its entries are written
    in printable characters: bytes that are printable stand for themselves, the
    others for the characters from U+0100 on, in ascending order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    entries = tokenizer.get_vocab(with_added_tokens=True)
    tokens = [b""] * (max(entries.values()) + 1)
    for entry, i in entries.items():
        tokens[i] = bytes(map(byte.__getitem__, entry)) if all(c in byte for c in entry) else entry.encode()
    return tokens


class Remembered(dict):
    """Ids of words that were encoded before; starts anew when full."""

    def __init__(self, encode: Callable[[str], bytes], prefix: str = ""):
        super().__init__()
        self.encode, self.prefix = encode, prefix

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.encode(self.prefix + word)
        return ids


class TextEncoder:
    """Encodes whole texts word by word, as 32-bit little-endian ids.

    A single space between two words always starts a new piece, and a single
    newline is a piece of its own, so words can be encoded, and remembered,
    one at a time.  A text with longer runs of white space goes through
    ``whole`` instead.
    """

    def __init__(self, piece: Callable[[str], bytes], whole: Callable[[str], bytes]):
        self.first, self.spaced = Remembered(piece), Remembered(piece, " ")
        self.newline, self.whole = piece("\n"), whole

    def __call__(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            return self.whole(text)
        parts, spaced = [], self.spaced
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            parts.append(self.first[first])
            parts.extend([spaced[word] for word in rest])
            parts.append(self.newline)
        parts.pop()
        return b"".join(parts)


class BytePairs:
    """Encoder and decoder for one vocabulary, given in rank order."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.rank = {token: i for i, token in enumerate(vocabulary)}
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(vocabulary):
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.split = regex.compile(SPLIT_PATTERN)
        self.sides: dict[int, tuple[list[int], list[int]]] = {}
        self.known_pairs: dict[tuple[int, int], bool] = {}
        self.text_encoder = TextEncoder(
            lambda text: b"".join(self.encode_piece(p.encode("utf-8", "surrogatepass"))
                                  for p in self.split.findall(text)),
            lambda text: b"".join([self.text_encoder.first[p] for p in self.split.findall(text)]))

    def growth(self, token: int) -> tuple[list[int], list[int]]:
        """The entries that successively stand at the left and at the right
        edge of ``token`` while it is merged from single bytes."""
        if token not in self.sides:
            parts = [self.rank[bytes([b])] for b in self.vocabulary[token]]
            left, right = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                joined = [self.rank.get(self.vocabulary[a] + self.vocabulary[b], len(self.vocabulary))
                          for a, b in zip(parts, parts[1:])]
                at = min(range(len(joined)), key=joined.__getitem__)
                if at == 0:
                    left.append(joined[at])
                if at == len(joined) - 1:
                    right.append(joined[at])
                parts[at:at + 2] = [joined[at]]
            self.sides[token] = left, right
        return self.sides[token]

    def compatible(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stay apart when their text is merged in rank order."""
        known = self.known_pairs.get((a, b))
        if known is None:
            if len(self.known_pairs) >= 4 * REMEMBERED:
                self.known_pairs.clear()
            known = self.known_pairs[a, b] = self._stay_apart(self.growth(a)[1], self.growth(b)[0])
        return known

    def _stay_apart(self, left: list[int], right: list[int]) -> bool:
        never = len(self.vocabulary)
        i = j = 0
        while True:
            next_left = left[i + 1] if i + 1 < len(left) else never
            next_right = right[j + 1] if j + 1 < len(right) else never
            across = self.rank.get(self.vocabulary[left[i]] + self.vocabulary[right[j]], never)
            # Of equal merges the leftmost comes first.
            if across < next_left and across <= next_right and across < never:
                return False
            if next_left == next_right == never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: bytes) -> bytes:
        """Ids of one piece of the split pattern."""
        whole = self.rank.get(piece)
        if whole is not None:
            return whole.to_bytes(4, "little")
        found: list[list[int]] = [[] for _ in piece]  # entries by start, ever longer
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            found[end + 1 - len(self.vocabulary[token])].append(token)
        chosen: list[int] = []
        tried: list[int] = []  # how many of the longest entries were given up, by chosen entry
        dead = set()
        at, skip = 0, 0
        while at < len(piece):
            options = found[at]
            for k in range(len(options) - 1 - skip, -1, -1):
                token = options[k]
                end = at + len(self.vocabulary[token])
                if end not in dead and (not chosen or self.compatible(chosen[-1], token)):
                    chosen.append(token)
                    tried.append(len(options) - k)
                    at, skip = end, 0
                    break
            else:
                dead.add(at)
                at -= len(self.vocabulary[chosen.pop()])
                skip = tried.pop()
        return np.array(chosen, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return self.text_encoder(text)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(documents: DataFrame, vocabulary: list[bytes], key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Columns ``key``, ``ids`` (32-bit little-endian, in one binary value) and
    ``decoded`` (the bytes that the ids stand for).

    Whole texts are encoded.  A missing text counts as empty and has no ids.
    Rows keep their number and keys, repeated or missing ones included.
    """
    return _encoded(documents, vocabulary, key, text, "ids binary, decoded binary",
                    lambda ids, decoded: [pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())])


def encoding_digests(documents: DataFrame, vocabulary: list[bytes], key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """As :func:`encode_documents`, but with the number of ids and the SHA-256 of
    ids and decoded bytes in place of both: ``n_tokens``, ``ids_sha256``, ``decoded_sha256``."""
    def digests(ids: list[bytes], decoded: list[bytes]) -> list[pa.Array]:
        return [pa.array([len(i) // 4 for i in ids], pa.int64()),
                *(pa.array([hashlib.sha256(v).hexdigest() for v in values]) for values in (ids, decoded))]

    return _encoded(documents, vocabulary, key, text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                    digests)


def _encoded(documents, vocabulary, key, text, columns, finish) -> DataFrame:
    kind = documents.schema[key].dataType.simpleString()
    names = ["key", *(c.split()[0] for c in columns.split(", "))]
    name = "byte pairs " + hashlib.sha256(b"\n".join(map(base64.b64encode, vocabulary))).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = kept_by_worker(name, lambda: BytePairs(vocabulary))
        for batch in slices(batches, "text", 2 << 20):
            ids = [pairs.encode(t) for t in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *finish(ids, [pairs.decode(i) for i in ids])], names)

    return map_arrow(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), run,
                     f"key {kind}, {columns}").withColumnRenamed("key", key)
