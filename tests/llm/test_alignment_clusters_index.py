"""Token alignment, exact clustering and the digest index against brute-force
versions, on rows made up for the tests."""

import collections
import hashlib
import os
import random
import uuid

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelake.llm import centroids, digest_index, queries, token_alignment

LONG = " ".join(random.Random(3).choice(["river", "naïve", "漢字", "42,", "(so)", "ﬁne"]) for _ in range(30_000))
TEXTS = [(1, "The river bends twice."), (2, None), (3, ""), (4, " "), (5, "a  b   c\n\n d"), (6, LONG), (7, "▁ is a sign"),
         (8, "The river bends twice."), (8, "The river bends twice."), (9, "<s> </s> <|endoftext|> 😀 \x00é"), (None, "no key"),
         (10, "\tx"), (11, "the end ")]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, "a", 1, 2) for k, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, row int, pairs int").repartition(3)


@pytest.fixture
def tables(spark, tmp_path):
    def save(**frames):
        for name, frame in frames.items():
            frame.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return save


def aligned_by_hand():
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    piece = lambda i: bytes([int(right.id_to_piece(i)[1:-1], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for key, text in TEXTS:
        a = left.encode(" " + text, add_special_tokens=False) if text else None
        b = right.encode(text) if text else []
        if not text or b"".join(map(piece, b)) != (" " + text).encode():
            found.append((key, [], [], [], ""))
            continue
        # Bytes that a left token covers, from a decoder of the library that knows nothing of our tables.
        a_bytes = [len(t.encode("utf-16-le")) // 2 for t in a.tokens]  # one printable character a byte
        ends_a, ends_b = np.cumsum(a_bytes).tolist(), np.cumsum([len(piece(i)) for i in b]).tolist()
        ids, links = a.ids, []
        j = 0
        for i, end in enumerate(ends_a):
            start = end - a_bytes[i]
            while ends_b[j] <= start:
                j += 1
            k = j
            while k < len(b) and (ends_b[k - 1] if k else 0) < end:
                links.append((ids[i], b[k]))
                k += 1
        common, groups = sorted(set(ends_a) & set(ends_b)), []
        at_a = at_b = 0
        for end in common:
            to_a, to_b = ends_a.index(end, at_a) + 1, ends_b.index(end, at_b) + 1
            groups.append(",".join(map(str, ids[at_a:to_a])) + "|" + ",".join(map(str, b[at_b:to_b])))
            at_a, at_b = to_a, to_b
        found.append((key, ids, b, links, ";".join(groups)))
    return found


def test_alignment_equals_a_plain_scan(spark, documents, tables):
    found = aligned_by_hand()
    held = collections.Counter(pair for row in found for pair in set(row[3]))
    best = collections.defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    expected = [(key, len(a), len(b), groups.count("|"), len(links), sum(held[p] == best[p[0]] for p in links),
                 sum(held[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                for key, a, b, links, groups in found]
    result = queries.tokenizer_alignment(spark, tables(documents=documents))
    assert result.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert collections.Counter(map(tuple, result.collect())) == collections.Counter(expected)
    assert sum(1 for row in expected if row[1]) >= 9


def test_rare_pairs_count_like_frequent_ones(documents):
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_documents(documents, open(f"{folder}/byte_bpe_50k.json").read(),
                                              open(f"{folder}/piece_bpe_32k.model", "rb").read()).cache()
    sums = [collections.Counter(map(repr, token_alignment.link_support(aligned, limit).collect())) for limit in (2, 1 << 18)]
    assert sums[0] == sums[1]
    assert token_alignment.link_support(aligned.where("false")).count() == 0


def vectors(spark, n=300, dimensions=64):
    r = np.random.default_rng(4)
    rows = [(i, [float(x) for x in r.normal(0, 0.2, dimensions).astype(np.float32)], "x") for i in range(n)]
    rows += [(n, rows[0][1], "x"), (n, rows[0][1], "x"), (n + 1, None, None), (n + 2, [], "x"), (n + 3, [0.5] * 63, "x"),
             (n + 4, [None] + [0.5] * 63, "x"), (n + 5, [float("nan")] + [0.5] * 63, "x"),
             (n + 6, [float("-inf")] + [0.5] * 63, "x"), (None, [0.25] * 64, "x")]
    return rows, spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster string").repartition(4)


def test_clusters_equal_plain_rounds(spark, tables):
    rows, table = vectors(spark)
    kept = [(k, [int(np.floor(256 * x)) for x in v]) for k, v, _ in rows
            if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    name = lambda k: hashlib.sha256(f"2:{'' if k is None else k}".encode()).hexdigest()
    centres = [v for _, v in sorted(kept, key=lambda kv: (name(kv[0]), kv[1]))[:40]]

    def assign():
        found = []
        for k, v in kept:
            distance = [sum((x - c) ** 2 for x, c in zip(v, centre)) for centre in centres]
            found.append((k, distance.index(min(distance)), min(distance), v))
        return found

    for _ in range(5):
        members = collections.defaultdict(list)
        for _, c, _, v in assign():
            members[c].append(v)
        centres = [[sum(x) // len(members[c]) for x in zip(*members[c])] if members[c] else centre
                   for c, centre in enumerate(centres)]
    found = assign()
    inertia = collections.Counter()
    for _, c, d, _ in found:
        inertia[c] += d
    expected = [(k, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
                for k, c, d, _ in found]
    result = queries.embedding_clusters(spark, tables(embeddings=table))
    assert collections.Counter(map(tuple, result.collect())) == collections.Counter(expected)


def test_clusters_of_few_or_no_vectors(spark):
    _, table = vectors(spark, 5)
    assert centroids.cluster_vectors(table.where("false")).count() == 0
    few = centroids.cluster_vectors(table.where("vec_id < 3")).collect()
    assert {r["distance"] for r in few} == {0} and len({r["cluster"] for r in few}) == 3
    with pytest.raises(Exception, match="steps"):
        centroids.cluster_vectors(table.select("vec_id", F.transform("embedding", lambda x: x * 1e9).alias("embedding"))).count()


def test_one_document_of_each_text_stays(spark, documents, tables):
    texts = collections.defaultdict(list)
    for key, text in TEXTS:
        texts[text or ""].append(key)
    result = queries.exact_duplicates(spark, tables(documents=documents))
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    rows = [tuple(r) for r in result.collect()]
    last = {t: max((k for k in keys if k is not None), default=None) for t, keys in texts.items()}
    assert collections.Counter(r[:3] + r[4:] for r in rows) == collections.Counter(
        (key, last[text or ""], len(texts[text or ""]), hashlib.sha256((text or "").encode()).hexdigest()) for key, text in TEXTS)
    stay = [r for r in rows if r[3]]
    assert len(stay) == len(texts) and all(r[0] == r[1] for r in stay)


def test_the_index_remembers_earlier_documents(spark):
    index = f"digests_{uuid.uuid4().hex}"

    def add(rows):
        given = spark.createDataFrame(rows, "id string, body string, digest int").repartition(2)
        return {r["id"]: (r["keep_id"], r["group_size"], r["kept"])
                for r in digest_index.deduplicate(given, index, "id", "body", buckets=3).collect()}

    first = [("a", "one", 1), ("b", "one", 1), ("c", "two", 1)]
    answer = {"a": ("b", 2, False), "b": ("b", 2, True), "c": ("c", 1, True)}
    assert add(first) == answer
    assert add([("d", "one", 1), ("e", "three", 1)]) == {"d": ("b", 1, False), "e": ("e", 1, True)}
    assert add(first) == answer  # as after a run that was stopped
    assert add([]) == {}
    assert spark.table(index).count() == 3
    spark.sql(f"DROP TABLE {index}")


def test_a_very_common_text_is_not_gathered(spark):
    given = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(
        F.col("id").cast("string")).alias("text"))
    index = f"digests_{uuid.uuid4().hex}"
    rows = digest_index.deduplicate(given, index)
    assert rows.where("text_sha256 = sha2('same', 256) AND keep_id = 4998 AND group_size = 1667").count() == 1667
    assert rows.where("kept").count() == 5000 - 1666
    plan = rows._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
    spark.sql(f"DROP TABLE {index}")
