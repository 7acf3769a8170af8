"""Learned operators: accuracy on documents they have not seen, and odd input."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from barwise.llm import language_id, quality_ranking
from tests.llm.odd_rows import ODD_TEXTS, SCHEMA, document_rows

#: Invented vocabularies that stand for languages.
WORDS = {
    "aa": "kora belu timani sarovo nelika dorupa".split(),
    "bb": "strunk pfelt grumsch knarz blitzen wrotz".split(),
    "cc": "eauille trouvaise queneau oiseaux feuillet".split(),
}


def invented(rng, lang, n=60):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    texts = [(i, invented(rng, lang), lang) for i, lang in enumerate(rng.choices(list(WORDS), k=300))]
    known = spark.createDataFrame(texts[:200], "doc_id long, text string, lang string")
    dictionaries = language_id.learn_dictionaries(known)
    assert set(dictionaries) == set(WORDS)
    assert dictionaries == language_id.learn_dictionaries(known.repartition(3))
    unseen = spark.createDataFrame([(i, t, None, 1) for i, t, _ in texts[200:]], "doc_id long, text string, lang string, found int")
    rows = {r["doc_id"]: r for r in language_id.identify(unseen, dictionaries).select("row.*", "lang_pred", "score", "accepted").collect()}
    assert all(rows[i]["lang_pred"] == lang and rows[i]["accepted"] and 0.5 < rows[i]["score"] <= 1 for i, _, lang in texts[200:])


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame(document_rows(ODD_TEXTS + [(50, "123 _ !?")]), SCHEMA)
    dictionaries = {"aa": " ".join(WORDS["aa"] * 9).encode(), "bb": " ".join(WORDS["bb"] * 9).encode()}
    rows = language_id.identify(docs, dictionaries).select("row.doc_id", "lang_pred", "score", "accepted").collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {1, 2, 3, 50}
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert not any(r["accepted"] for r in rows if r["lang_pred"] == "und")
    assert {r["lang_pred"] for r in language_id.identify(docs, {}).collect()} == {"und"}
    assert language_id.learn_dictionaries(docs.limit(0)) == {}
    assert language_id.identify(docs.limit(0), dictionaries).count() == 0


def test_texts_without_letters_have_no_language():
    known = (("en", b"the and of"),)
    assert [language_id.classify(t, known)[0] for t in ("½ ²", "Ⅷ ½", "12 _!", "", None)] == ["und"] * 5
    assert language_id.classify("½ a", known)[0] == "en"


def test_without_labels_documents_with_letters_are_kept(spark):
    docs = spark.createDataFrame(document_rows([(1, "some text"), (2, "½ 12"), (3, None)]), SCHEMA)
    found = language_id.identify(docs, language_id.learn_dictionaries(docs.withColumn("lang", F.lit(None).cast("string"))))
    assert {r["row"]["doc_id"]: (r["lang_pred"], r["accepted"]) for r in found.collect()} == {1: ("und", True), 2: ("und", False), 3: ("und", False)}


def test_texts_of_every_length_teach(spark):
    rng = random.Random(4)
    lengths = {"aa": 3, "bb": 2000, "cc": 60}
    known = [(i, invented(rng, lang, lengths[lang]), lang) for i, lang in enumerate(list(WORDS) * 30)]
    dictionaries = language_id.learn_dictionaries(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert set(dictionaries) == set(WORDS)
    assert all(len(d) < language_id.SAMPLE_CHARS + 2 * language_id.PIECE_CHARS for d in dictionaries.values())
    assert all(language_id.classify(invented(rng, lang), tuple(dictionaries.items()))[0] == lang for lang in WORDS)


def test_unlearned_language_is_rejected(spark):
    rng = random.Random(5)
    letters = {"aa": "abdeiklmnoprstu", "bb": "cfghjqvwxyzäöüß", "other": "abcdefghijklmnopqrstuvwxyz"}
    words = {lang: ["".join(rng.choices(found, k=rng.randrange(2, 9))) for _ in range(300)] for lang, found in letters.items()}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    dictionaries = {lang: text(lang, 3000).encode() for lang in ("aa", "bb")}
    rows = [(i, text(lang, n), lang) for i, (lang, n) in enumerate([(lang, n) for lang in ("aa", "bb") for n in (8, 150) for _ in range(10)])]
    rows += [(100 + i, text("other", 300), "other") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, dictionaries).select("row.lang", "accepted", "lang_pred").collect()
    assert all(r["accepted"] == (r["lang"] != "other") for r in found)
    assert all(r["lang_pred"] == r["lang"] for r in found if r["accepted"])


def test_every_labelled_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "ALL_SAMPLES_CHARS", 50_000)
    rng = random.Random(6)
    known = [(i, invented(rng, "aa", 100), f"l{i % 250}") for i in range(500)]
    dictionaries = language_id.learn_dictionaries(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert len(dictionaries) == 250
    assert sum(map(len, dictionaries.values())) <= 2 * 50_000


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    texts = []
    for i in range(400):
        good = rng.random() < 0.8
        text = invented(rng, rng.choice(list(WORDS)), rng.randrange(20, 90))
        texts.append((i, text if good else text.upper().replace(" ", "!! "), int(good)))
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    labels = [(i, q, 0) for i, _, q in texts[:250]] + [(3, 1 - texts[3][2], 0), (None, 1, 0), (5, None, 0)]
    ranking = quality_ranking.learn(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in quality_ranking.score_documents(docs, ranking, ["doc_id"]).collect()}
    right = [(scores[i] >= quality_ranking.CUT_SCORE) == bool(q) for i, _, q in texts[250:]]
    assert np.mean(right) > 0.97


def test_quality_threshold_does_not_depend_on_the_sample(spark):
    """Where good and bad texts overlap, the share of texts called bad stays that of the labels."""
    rng = random.Random(7)
    rows = []
    for i in range(2000):
        good = rng.random() < 0.8
        loud = rng.gauss(0.35 if good else 0.55, 0.15)
        words = [w.upper() if rng.random() < loud else w for w in invented(rng, "aa", 40).split()]
        rows.append((i, " ".join(words), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    for sample in (150, 6_000):
        ranking = quality_ranking.learn(docs.drop("quality"), docs.select("doc_id", "quality"), sample)
        scores = ranking.score(np.stack([quality_ranking.features(t) for _, t, _ in rows]))
        assert abs(np.mean(scores < quality_ranking.CUT_SCORE) - 0.2) < 0.06


def test_repeated_id_sends_one_text_to_the_fit(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality_ranking, "fit", lambda better, worse, *_: sizes.append((len(better), len(worse))))
    docs = spark.createDataFrame([(1, f"text {'x' * i}") for i in range(50)] + [(2, "other")], "doc_id long, text string")
    quality_ranking.learn(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert sizes == [(1, 1)]


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(document_rows(ODD_TEXTS), SCHEMA)
    labels = spark.createDataFrame([(4, 1), (5, 1), (6, 0), (8, 1), (2, 0)], "doc_id long, quality int")
    ranking = quality_ranking.learn(docs, labels)
    rows = quality_ranking.score_documents(docs, ranking, ["doc_id"]).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows)
    nothing = quality_ranking.learn(docs, labels.limit(0))
    assert {round(r["score"], 6) for r in quality_ranking.score_documents(docs, nothing, ["doc_id"]).collect()} == {0.3}
    assert quality_ranking.score_documents(docs.limit(0), ranking, ["doc_id"]).count() == 0


def test_every_labelled_document_takes_part(spark):
    def measured(ids):
        return quality_ranking.Measured(spark.createDataFrame([(i, bytearray(b"x")) for i in ids], "doc_id long, features binary"), len(ids))

    rows = quality_ranking.in_blocks(measured(range(900)), measured(range(900, 907)), 200).collect()
    assert sorted(r["doc_id"] for r in rows if r["quality"]) == list(range(900))
    assert {(r["block"], r["doc_id"]) for r in rows if not r["quality"]} == {(b, i) for b in range(5) for i in range(900, 907)}

    better, worse = np.diag(np.arange(1.0, 31)), np.zeros((4, 30))
    assert {gap.sum() for gap in quality_ranking.preference_pairs(better, worse, 10)} == set(range(1, 31))


def test_labels_beyond_one_block_move_the_threshold_and_the_weights(spark):
    """Only one good text in 300 has digits, and none of the bad ones."""
    rng = random.Random(8)
    rows = [(i, invented(rng, "aa", 30) + (" 0123456789" * 9 if i % 300 == 7 else "" if i % 3 else "!!!!"), int(i % 3 > 0 or i % 300 == 7)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranking = quality_ranking.learn(docs.drop("quality"), docs.select("doc_id", "quality"), 200)
    assert all(ranking.weights[48:58] > 0)
