"""Held-out accuracy of the fitted models on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from medledger.llm import language, quality, samples

SYLLABLES = {"aa": "ka lo mi ta ru ne si po".split(), "bb": "str ond ung sch ach eit per vor".split()}


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts of two invented languages, some of them junk."""
    rng = random.Random(8)
    rows = []
    for i in range(400):
        name = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choice(SYLLABLES[name]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 200))]
        good = int(rng.random() < 0.8)
        rows.append((i, " ".join(w if good else w + rng.choice(["$$$", "%%%", "###"]) for w in words), name, good))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").cache()


def test_language_counts_do_not_depend_on_the_parts():
    text = "Ab, c\u03a3  d\u00e9f... ghi " * 9
    whole = language.ngram_counts(text, 512).tolist()
    assert all(language.ngram_counts(text, 512, size).tolist() == whole for size in (1, 2, 3, 50))


def test_language_of_held_out_texts(spark, labelled, documents, nothing):
    held_out = language.is_held_out("doc_id", 3, 1)
    model = language.train_language_model(labelled.where(~held_out))
    found = language.identify_language(labelled.where(held_out), model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.99 * len(found) > 50
    assert not any(r.rejected for r in found)
    odd = language.identify_language(documents.where("doc_id in (300, 301, 302)"), model).collect()
    assert {(r.lang_pred, r.score, r.rejected) for r in odd} == {("und", 0.0, True)}
    assert language.identify_language(nothing, model).count() == 0
    assert language.train_language_model(nothing).languages == []


def test_an_unlearned_language_is_rejected_and_short_texts_stay(spark, labelled):
    odd = spark.createDataFrame([(1000, "ka", "aa"), (1001, "x q", "aa"), (1002, "str", "bb")], "doc_id long, text string, lang string")
    model = language.train_language_model(labelled.select("doc_id", "text", "lang").unionByName(odd))
    rng = random.Random(4)
    known = [" ".join("".join(rng.choice(s) for _ in range(3)) for _ in range(n)) for s in SYLLABLES.values() for n in (1, 2, 4, 300)]
    # shares letters and some syllables with the known languages
    other = [" ".join("".join(rng.choice("wol ski prze ny czy ich ka mi".split()) for _ in range(3)) for _ in range(n)) for n in (100, 300, 3000)]
    assert [model.predict(t)[2] for t in known] == [False] * 8
    assert [model.predict(" ".join([t] * 50))[2] for t in known] == [False] * 8
    assert [model.predict(t)[2] for t in other] == [True] * 3


def test_quality_of_held_out_texts(spark, labelled, documents, nothing):
    held_out = language.is_held_out("doc_id", 5, 0)
    network = quality.train_quality_network(labelled.where(~held_out))
    found = quality.score_quality(labelled.where(held_out), network).collect()
    assert sum((r.score >= 0.5) == r.quality for r in found) >= 0.95 * len(found) > 30
    scores = [r.score for r in quality.score_quality(documents, network).collect()]
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(nothing, network).count() == 0
    assert 0 <= quality.train_quality_network(labelled.where("false")).score(None) <= 1


def test_a_rare_label_is_learned_beside_a_common_one(spark):
    texts = F.when(F.col("doc_id") % 200 == 0, "strond ungsch acheit").otherwise("kalomi taru nesipo")
    df = spark.range(6000).withColumnRenamed("id", "doc_id").withColumn("text", texts).withColumn("lang", F.when(F.col("doc_id") % 200 == 0, "bb").otherwise("aa"))
    sample = samples.labelled_texts(df, "doc_id", "text", "lang", 20, 100_000)
    assert Counter(r.label for r in sample) == {"aa": 20, "bb": 20}
    assert sample == samples.labelled_texts(df.repartition(5), "doc_id", "text", "lang", 20, 100_000)
    few = samples.labelled_texts(df, "doc_id", "text", "lang", 20, 2000)  # room for 8 texts of each label
    assert Counter(r.label for r in few) == {"aa": 8, "bb": 8} and {r.t for r in few} == {"strond ungsch acheit", "kalomi taru nesipo"}
    assert set(language.train_language_model(df, sample=20).languages) == {"aa", "bb"}


def test_junk_counts_wherever_it_stands(labelled):
    network = quality.train_quality_network(labelled)
    clean, junk = "kalomi taru nesipo " * 60_000, "kalo$$$ mita%%% ruka### " * 50
    at_end, at_start = network.score(clean + junk), network.score(junk + clean)
    assert at_end == pytest.approx(at_start, abs=0.02) and at_end < network.score(clean) - 0.2
