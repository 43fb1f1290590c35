"""The jobs over stored text tables and every stage of the corpus pipeline, on
tables made up for the tests."""

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hirelake.llm import queries

GOOD = ("the river runs past seven green hills and a quiet town where people walk to market early every morning with "
        "baskets of bread apples honey and letters for friends across the old stone bridge").split()
# Stand-ins for insults and for junk, made up for the test.
INSULTS = ["grobnik", "vile blarg", "filthy snorp"]


def text_of(kind, number):
    r = random.Random(f"{kind}{number}")
    words = [r.choice(GOOD) for _ in range(r.randint(60, 110))]
    if kind == "toxic":
        for _ in range(4):
            words.insert(r.randrange(len(words)), f"you {r.choice(INSULTS)}")
    if kind == "bad":
        words = [r.choice(["$$$", "##", "%7f", "|x|", "BUY", "0x" + r.choice("abcdef") * 3]) for _ in words]
    return " ".join(words)


KINDS = {i: "toxic" if i % 4 == 1 else "bad" if i % 4 == 3 else "good" for i in range(240)}
TEXTS = {i: text_of(kind, i) for i, kind in KINDS.items()}
TEXTS |= {500: None, 501: "", 502: TEXTS[0], 503: TEXTS[0] + " tonight"}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Folders with both tables: labels as they are, and with those of one fold turned round."""
    def write(name, turned):
        folder = str(tmp_path_factory.mktemp(name))
        spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in TEXTS.items()],
                              "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
        labels = [(i, int((kind != "bad") != turned(i)), int((kind == "toxic") != turned(i))) for i, kind in KINDS.items()]
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return folder

    return {"as they are": write("plain", lambda i: False), "toxicity": write("toxicity", lambda i: crc(i) % 4 == 2),
            "quality": write("quality", lambda i: crc(i) % 5 == 0)}


def crc(key):
    return zlib.crc32(str(key).encode())


@pytest.mark.parametrize(("job", "turned", "folds", "held", "positive"), [
    (queries.toxic_text, "toxicity", 4, 2, lambda kind: kind == "toxic"),
    (queries.text_quality, "quality", 5, 0, lambda kind: kind != "bad")])
def test_held_out_labels_are_never_learned_from(spark, stored, job, turned, folds, held, positive):
    found = {r["doc_id"]: r for r in job(spark, stored["as they are"]).collect()}
    assert set(found) == set(TEXTS)
    for i, r in found.items():
        assert r["held_out"] == (crc(i) % folds == held) and 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)
    unseen = [i for i, r in found.items() if r["held_out"] and i in KINDS]
    assert sum(found[i]["predicted"] == positive(KINDS[i]) for i in unseen) >= 0.95 * len(unseen) > 30
    again = {r["doc_id"]: r["score"] for r in job(spark, stored[turned]).collect()}
    assert again == pytest.approx({i: r["score"] for i, r in found.items()}, abs=1e-6)


def test_base_rule_and_learned_rules(spark, stored):
    found = {r["doc_id"]: r for r in queries.rule_filtered_text(spark, stored["as they are"]).collect()}
    assert set(found) == set(TEXTS)
    for i, r in found.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[i] or "")
        assert r["n_words"] == len(words)
        assert r["base_failed"] == (len(words) < 50 or 100 * r["n_repeat_words"] > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])
        if not r["base_failed"]:
            assert r["kept"] == (KINDS.get(i) != "bad")


def test_stages_keep_clean_documents(spark, stored):
    docs = spark.read.parquet(f"{stored['as they are']}/documents.parquet")

    def ids(stage, rows):
        kept = stage(spark, rows, stored["as they are"])
        assert kept.columns == list(corpus_pipeline.COLUMNS)
        found = {tuple(r) for r in kept.collect()}
        assert found <= {tuple(r) for r in rows.collect()}  # rows stay as they are
        return {r[0] for r in found}

    toxic, bad = ({i for i, k in KINDS.items() if k == kind} for kind in ("toxic", "bad"))
    assert ids(corpus_pipeline.drop_toxic, docs) == set(TEXTS) - toxic
    assert ids(corpus_pipeline.keep_good, docs) & set(KINDS) == set(KINDS) - bad
    # 0, 502 and 503 say the same; missing and empty texts are equal, too.
    assert ids(corpus_pipeline.keep_one_of_each, docs) == set(TEXTS) - {501, 502, 503}
    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.cut_repeats):
        assert not ids(stage, docs.where("false"))


def test_pipeline_packs_what_the_stages_keep(spark, stored):
    packed = corpus_pipeline.run(spark, stored["as they are"])
    found = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    clean = {i for i, kind in KINDS.items() if kind == "good"}
    assert clean <= found and not found & ({i for i, kind in KINDS.items() if kind != "good"} | {502, 503})
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fill.where("n != end OR n > 1024").count() == 0
