"""Text operators against brute-force versions and exact round trips, on rows
made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hirelake.llm import (
    byte_pairs,
    compression,
    fingerprints,
    licences,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    toxicity,
    web_pages,
)

WORDS = "the of and river stone bright über café 漢字 walks slowly over seven green hills today".split()
LINE = "A line of well over fifty bytes that several documents have in common, word for word."


def sentence(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ",", "."]) for _ in range(n))


LONG = sentence(1, 40_000)
#: Keys and texts with missing, empty, very long, equal and repeated ones.
ODD = [(1, sentence(2, 90)), (2, None), (3, ""), (4, " \n\t "), (5, LONG), (6, sentence(2, 90)), (7, "x" * 60), (7, "x" * 60),
       (None, "no key " * 12), (8, LINE + "\n" + sentence(3, 30)), (9, sentence(4, 30) + "\n" + LINE), (10, LINE + "!"),
       (11, sentence(2, 88) + " new end"), (12, "all rights reserved"), (13, "\x00\x85　😀 'll we'll  a")]


@pytest.fixture(scope="module")
def odd(spark):
    """The rows with extra columns whose names the operators use themselves."""
    rows = [(k, t, "a", 1) for k, t in ODD]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, label int").repartition(3).cache()


@pytest.fixture(scope="module")
def none(odd):
    return odd.where("false")


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(a, b):
    assert collections.Counter(map(repr, a)) == collections.Counter(map(repr, b))


def test_word_statistics(odd, none):
    def count(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + j for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered)

    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    same(rows(quality_rules.text_statistics(odd).select(*columns)), [(k, *count(t)) for k, t in ODD])
    assert quality_rules.text_statistics(none).count() == 0


def test_learned_rules_find_the_planted_condition(spark):
    r = random.Random(5)
    data = [(r.random(), r.random()) for _ in range(1500)]
    df = spark.createDataFrame([(a, b, int(not (a > 0.7 and b <= 0.5))) for a, b in data], "a double, b double, label int")
    rules = quality_rules.learn_rules(df, ("a", "b"), min_precision=0.9)
    verdict = df.withColumn("bad", quality_rules.rejected(rules))
    right = verdict.where(F.col("bad") == (F.col("label") == 0)).count() / 1500
    assert right > 0.95, list(map(str, sum(rules, ())))
    assert quality_rules.learn_rules(df.where("false"), ("a", "b")) == []


def test_licence_phrases_and_containment(spark, odd, none):
    texts = ["CC BY, cc-by and All Rights\nReserved", "Licensed under CC BY-NC 4.0.", "Released under the MIT License.",
             "ccby general public licenses", None, "General Public License general public license"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r for r in licences.scan_licences(df).collect()}
    assert [tuple(got[i][1:5]) for i in range(6)] == [
        (8, 3, 0, 5), (7, 1, 2, 2), (5, 0, None, None), (4, 0, None, None), (0, 0, None, None), (6, 2, 0, 3)]
    assert got[0]["base_labels"] == ["cc-by", "reserved"]
    assert got[1]["labels"] == ["cc-by", "cc-by-nc"] and [d["label"] for d in got[1]["detections"]] == ["cc-by-nc"]
    assert got[2]["labels"] == ["mit"] and got[3]["score"] == 0 < got[2]["score"] <= 1
    assert len(licences.signature_rules()) > 200
    assert licences.scan_licences(odd).count() == len(ODD) and licences.scan_licences(none).count() == 0


def test_short_licence_names_and_spdx_tags(spark):
    texts = {"Licensed under the GPL": "gpl", "LGPL v2.1": "lgpl", "SPDX-License-Identifier: GPL-2.0-only": "gpl",
             "under GPLv3 or later": "gpl", "the GNU AGPL, version 3": "agpl", "MPL 2.0": "mpl", "the EPL season": "",
             "SPDX-License-Identifier: CC-BY-NC-4.0": "cc-by,cc-by-nc", "SPDX-License-Identifier: BSD-3-Clause": "bsd-3",
             "Distributed under the MPL": "mpl", "GFDL": "gfdl", "CDDL 1.0": "cddl", "EPL-2.0": "epl",
             "SPDX-License-Identifier: Python-2.0": "psf", "SPDX-License-Identifier: MIT": "mit"}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: ",".join(r["labels"]) for r in licences.scan_licences(df).collect()}
    assert {t: got[i] for i, t in enumerate(texts)} == texts


def test_everyday_words_and_licence_clauses(spark):
    texts = {"subject to the artistic direction": "", "governed by the general public mood": "", "published under the ruby moon": "",
             "Apache-2.0": "apache", "an MIT-licensed tool": "mit", "under the Apache 2 license": "apache",
             "you may not use this file except in compliance with the License": "apache", "the Artistic Licence 2.0": "artistic",
             "released under the terms of the Ruby license": "ruby", "licensed under Apache 2": "apache",
             "The origin of this software must not be misrepresented": "zlib",
             "Redistributions in binary form must reproduce the above copyright notice": "bsd"}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: ",".join(r["labels"]) for r in licences.scan_licences(df).collect()}
    assert {t: got[i] for i, t in enumerate(texts)} == texts


def test_fingerprints_recover_changes(spark, none):
    a = "\n".join(f"paragraph number {i} of the text" for i in range(40))
    b = a.replace("number 7 ", "number seven ") + "\none more"
    df = spark.createDataFrame([(1, a, b, a), (2, None, "", "x"), (3, LONG, LONG[::-1], LONG[:-9])], "doc_id int, a string, b string, c string")
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_versions(df, ["a", "b", "c"]).collect()}
    assert sorted(c["n"] for c in got[1]["changes"][0]) == [-1, -1, 1] and got[1]["changes"][1] == []
    assert got[1]["likeness"] == [pytest.approx(39 / 42), 1.0] and got[2]["likeness"] == [1.0, 0.0]
    assert got[1]["fingerprints"][0] == got[1]["fingerprints"][2] != got[1]["fingerprints"][1]
    assert got[3]["likeness"][0] < 0.1 < 0.9 < got[3]["likeness"][1]


def test_next_text_goes_round(odd, none):
    order = sorted(((-(1 << 63) if k is None else k, t or ""), k) for k, t in ODD)
    want = [(k, t, order[(i + 1) % len(order)][0][1]) for i, ((_, t), k) in enumerate(order)]
    same(rows(fingerprints.with_next_text(odd)), want)
    assert fingerprints.with_next_text(none).count() == 0


def without_repeats(data):
    """What stays of each text, by brute force."""
    def start(k):
        return -(1 << 63) if k is None else k

    first = {}
    for k, t in data:
        raw = (t or "").encode()
        for i in range(len(raw) - 49):
            s = raw[i:i + 50]
            first[s] = min(first.get(s, start(k)), start(k))
    want = []
    for k, t in data:
        raw = (t or "").encode()
        covered = np.zeros(len(raw), bool)
        for i in range(len(raw) - 49):
            if first[raw[i:i + 50]] < start(k):
                covered[i:i + 50] = True
        want.append((k, len(raw), np.frombuffer(raw, np.uint8)[~covered].tobytes()))
    return want


def test_repeated_passages(odd, none):
    want = without_repeats(ODD)
    got = repeated_passages.remove_repeated_passages(odd).collect()
    same([(r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in got], want)
    assert all(r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"]) for r in got)
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_common_phrase_in_different_surroundings(spark, monkeypatch):
    """No suffix array gets all stretches around a phrase that very many texts hold."""
    data = [(i, f"{sentence(i, 12)} a phrase that is in every text of all {sentence(i % 40, 3)} {sentence(i, 12)}") for i in range(200)]
    compared, split = [], repeated_passages.by_anchor_size

    def watched(passages, limit):
        few, many = split(passages, limit)
        compared.append((few.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0, many.count()))
        return few, many

    monkeypatch.setattr(repeated_passages, "_BUCKET", 80)
    monkeypatch.setattr(repeated_passages, "by_anchor_size", watched)
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(data, "doc_id bigint, text string")).collect()
    same([(r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in got], without_repeats(data))
    assert compared[0][0] <= 20 and compared[0][1] > 100


def test_cut_texts_keep_their_other_characters(spark):
    """Texts made up for the test: one holds replacement characters, and two share
    a passage that starts inside a character (the second byte of both is A9)."""
    data = [(1, "a \ufffd b\ufffd"), (2, "first é" + LINE), (3, "\ufffd then ĩ" + LINE + " 漢字")]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in data],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    want = [*data[:2], (3, "\ufffd then  漢字")]
    same(rows(corpus_pipeline.cut_repeats(spark, docs, "")), [(k, t, "en", "web", len(t)) for k, t in want])


def test_suffix_order():
    r = random.Random(6)
    for _ in range(60):
        text = np.array([r.choice([0, 1, 1, 2, 3]) for _ in range(r.randint(1, 200))] + [0], np.uint8)
        order, raw = repeated_passages.suffix_order(text), text.tobytes()
        keys = [raw[i:i + 50].ljust(50, b"\0") for i in order]
        assert sorted(order.tolist()) == list(range(len(text))) and keys == sorted(keys)


def test_near_duplicate_classes(odd, none):
    grams = [frozenset(zip(*[w[i:] for i in range(min(5, len(w)))], strict=False)) for w in ((t or "").split() for _, t in ODD)]

    def linked(i, j):
        a, b = grams[i], grams[j]
        return (ODD[i][1] or "") == (ODD[j][1] or "") or bool(a and b) and len(a & b) >= 0.8 * len(a | b)

    n = len(ODD)
    part = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                part = [part[j] if p == part[i] else p for p in part]
    want = [(k, min((ODD[j][0] for j in range(n) if part[j] == part[i] and ODD[j][0] is not None), default=None),
             sum(linked(i, j) for j in range(n) if j != i)) for i, (k, _) in enumerate(ODD)]
    same(rows(near_duplicates.near_duplicate_classes(odd)), want)
    assert near_duplicates.near_duplicate_classes(none).count() == 0


def test_connections_grow_with_a_group_of_near_copies(spark, monkeypatch):
    """Blocks of a large group are compared in pairs, but a text is connected once."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    words = sentence(11, 400).split()
    copies = [(i, " ".join([*words[:i], f"change{i}", *words[i + 1:]])) for i in range(60)] + [(100, sentence(12, 400))]
    found = {r["doc_id"]: tuple(r)[1:] for r in
             near_duplicates.near_duplicate_classes(spark.createDataFrame(copies, "doc_id bigint, text string")).collect()}
    grams = [{tuple(t.split()[j:j + 5]) for j in range(396)} for _, t in copies]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in grams) - 1 for a in grams]
    assert found == {k: (0 if k < 60 else k, n) for (k, _), n in zip(copies, links)}

    made = []
    connected = near_duplicates.connected_components
    monkeypatch.setattr(near_duplicates, "connected_components", lambda rows: made.append(rows.where("a != b").count()) or connected(rows))
    near_duplicates.near_duplicate_classes(spark.createDataFrame(copies, "doc_id bigint, text string")).count()
    assert made[0] < 2 * len(copies)  # each meets a leader in up to 16 trees
    assert made[1] < 2 * len(copies)  # 60 texts in 8 blocks; each meets all others


def test_byte_pairs_equal_the_reference_encoder_and_decode_back(odd, none):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        vocabulary = byte_pairs.read_ranks(f.read())
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(vocabulary)})
    want = [(k, np.array(known.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for k, t in ODD]
    same([(k, bytes(i), bytes(d)) for k, i, d in rows(byte_pairs.encode_documents(odd, vocabulary))], want)
    assert byte_pairs.encoding_digests(none, vocabulary).count() == 0
    pairs, r = byte_pairs.BytePairs(vocabulary), random.Random(7)
    for _ in range(2000):
        text = "".join(r.choice([" ", "\n", "a", "==", "ing", "'s", "é", "漢", "\x1c", "1"]) for _ in range(r.randint(0, 20)))
        assert np.frombuffer(pairs.encode(text), "<u4").tolist() == known.encode_ordinary(text)


def test_packing_places_every_token_once(odd, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    got = packing.pack_documents(odd, tokenizer_json, end_id=2, capacity=64).collect()
    places = collections.defaultdict(list)
    for r in got:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(spans)]).tolist()]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 64
    tokenizer = Tokenizer.from_file(path)
    want = []
    for k, t in ODD:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        want += [(k, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    same([tuple(r)[:5] for r in got], want)
    assert len(places) <= -(-sum(r["length"] for r in got) // 64) + 2
    assert packing.pack_documents(none, tokenizer_json, 2).count() == 0


def labelled(spark, label_of, texts):
    return spark.createDataFrame([(t, label_of(i)) for i, t in enumerate(texts)], "text string, label int")


def test_toxic_spans(spark, odd, none):
    # "grumbl..." stands for a toxic stem; all texts are made up for the test.
    bad = [sentence(i, 40) + f" grumbl{e} " + sentence(i + 900, 20) for i, e in zip(range(120), ["ix", "on", "ast", "ur"] * 30)]
    good = [sentence(i, 60) for i in range(2000, 2200)]
    model = toxicity.fit(labelled(spark, lambda i: int(i < 120), bad + good))
    df = spark.createDataFrame([(1, "the river grumblex slowly"), (2, sentence(77, 5000)), (3, ""), (4, None)], "doc_id int, text string")
    got = {r["doc_id"]: r for r in toxicity.score(df, model).collect()}
    assert got[1]["score"] > 0.7 and [(s["start"], s["end"]) for s in got[1]["spans"]] == [(10, 18)]
    assert max(got[i]["score"] for i in (2, 3, 4)) < 0.3 and got[3]["score"] == got[4]["score"]
    assert toxicity.score(odd, toxicity.fit(none)).count() == len(ODD) and toxicity.score(none, model).count() == 0


def test_chain_marginals_equal_enumeration():
    r = np.random.default_rng(8)
    odds, move, start = r.uniform(0.1, 5, 9), r.uniform(0.2, 3, (2, 2)), np.array([1.0, 0.5])
    first = np.zeros(9, bool)
    first[[0, 4]] = True
    want = np.zeros(9)
    for a, b in ((0, 4), (4, 9)):
        total = 0
        for m in range(1 << (b - a)):
            s = [m >> i & 1 for i in range(b - a)]
            p = start[s[0]] * np.prod([odds[a + i] ** x for i, x in enumerate(s)]) * np.prod([move[x, y] for x, y in zip(s, s[1:])])
            total += p
            want[a:b] += p * np.array(s)
        want[a:b] /= total
    assert np.allclose(toxicity.marginals(odds, first, move, start), want)


def test_compression_tells_good_from_bad(spark, odd, none):
    texts = [sentence(i, 80) if i % 2 else sentence(i, 80).upper().replace(" ", "!! ") for i in range(400)]
    model = compression.fit(labelled(spark, lambda i: i % 2, texts))
    new = [sentence(i, 70) if i % 2 else sentence(i, 70).upper().replace(" ", "!! ") for i in range(900, 1000)]
    df = spark.createDataFrame(list(enumerate(new)), "doc_id int, text string")
    right = sum((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in compression.score(df, model).collect())
    assert right >= 97
    assert compression.score(odd, compression.fit(none)).count() == len(ODD) and compression.score(none, model).count() == 0


def test_main_text_of_pages(spark):
    def page(i):
        return (f"<html><head><title>t</title><script>var a = '</p>{i}'</script></head><body><nav><a href=x>Menu {i}</a></nav>"
                f"<div class='top-ad'>Buy {i}</div><div class=content><h1>Head&amp;line {i}</h1><p>One  <b>bold</b>\n word {i}<p>Two"
                f"<aside>Aside</aside><form>Mail<input></form></div><div id=comments><p>Reader {i}</p></div><footer>End {i}</footer>")

    data = [(i, "http://site.example/a", page(i)) for i in range(6)] + [
        (6, "http://site.example/b", None), (7, None, "just text &lt;b&gt;"), (7, "", ""), (8, "http://one.example", "<p>a<br>b")]
    df = spark.createDataFrame(data, "page_id int, url string, html string")
    want = [(i, f"Head&line {i}\n\nOne bold word {i}\n\nTwo") for i in range(6)] + [(6, ""), (7, "just text <b>"), (7, ""), (8, "a b")]
    same(rows(web_pages.extract_main_text(df).select("page_id", "text")), want)
    assert web_pages.extract_main_text(df.where("false")).count() == 0


def main_texts(spark, pages):
    """Main texts of pages that are made up for the test and share a host."""
    df = spark.createDataFrame([(i, "http://site.example/a", p) for i, p in enumerate(pages)], "page_id int, url string, html string")
    return [r["text"] for r in web_pages.extract_main_text(df).orderBy("page_id").collect()]


@pytest.mark.parametrize("around", [
    "<body class='no-sidebar'>{}</body>", "<body><article class='post has-share-buttons'>{}</article></body>",
    "<body><form id=aspnetForm>{}</form></body>", "<body><div class='content with-sidebar'>{}</div></body>"])
def test_names_never_cost_a_page_its_article(spark, around):
    pages = [around.format(f"<nav><a href=x>Menu {i}</a></nav><h1>Head {i}</h1><p>{sentence(i, 30)}</p>") for i in range(5)]
    assert main_texts(spark, pages) == [f"Head {i}\n\n{' '.join(sentence(i, 30).split())}" for i in range(5)]


def test_headline_and_lead_outside_the_longest_part_stay(spark):
    pages = [f"<body><article><header class=entry-header><h1>Head {i}</h1></header><p>Lead {i}</p><div class=content><p>"
             f"{sentence(i, 60)}</p></div></article><footer>End {i}</footer>" for i in range(5)]
    assert main_texts(spark, pages) == [f"Head {i}\n\nLead {i}\n\n{sentence(i, 60)}" for i in range(5)]


def test_notice_on_every_page_is_template(spark):
    pages = [f"<body><div class=content><h1>Head {i}</h1><p>{sentence(i, 30)}</p><div class=hinweis><p>Read our new terms.</p>"
             f"</div></div>" for i in range(5)]
    assert main_texts(spark, pages) == [f"Head {i}\n\n{sentence(i, 30)}" for i in range(5)]
    assert main_texts(spark, pages[:1] * 5) == [f"Head 0\n\n{sentence(0, 30)}\n\nRead our new terms."] * 5


@pytest.mark.parametrize(("part", "kept"), [
    ("<section class=related-work><p>Own {}</p></section>", True), ("<p class=search-term>Own {}</p>", True),
    ("<section><header><h2>Own {}</h2></header></section>", True), ("<div class=related-posts>Other {}</div>", False),
    ("<div class=teaser-box>Buy {}</div>", False), ("<div id=kommentare><p>Reader {}</p></div>", False)])
@pytest.mark.parametrize("around", ["<body>{}</body>", "<body><article>{}</article></body>"])
def test_names_are_read_as_a_whole(spark, around, part, kept):
    pages = [around.format(f"<p>{sentence(i, 30)}</p>{part.format(i)}<p>{sentence(i + 9, 30)}</p>") for i in range(2)]
    assert main_texts(spark, pages) == ["\n\n".join([sentence(i, 30), *([f"Own {i}"] if kept else []), sentence(i + 9, 30)])
                                        for i in range(2)]


def test_fixed_lines_around_the_text_go_and_those_within_stay(spark):
    pages = [f"<body><div><p>{sentence(i, 60)}</p><h2>Method</h2><p>{sentence(i + 9, 60)}</p><p>FOLLOW US</p></div></body>"
             for i in range(5)]
    assert main_texts(spark, pages) == [f"{sentence(i, 60)}\n\nMethod\n\n{sentence(i + 9, 60)}" for i in range(5)]


def test_digest_of_edited_text(spark, scratch_dir):
    from hirelake.llm import queries

    spark.createDataFrame([(1, "abcdefgh"), (2, "XY"), (5, None)], "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r["doc_id"]: r["edited_sha256"] for r in queries.edited_fingerprints(spark, scratch_dir).collect()}
    assert got == {k: hashlib.sha256(v).hexdigest() for k, v in ((1, b"abcdefXY"), (2, b"XY"), (5, b""))}
