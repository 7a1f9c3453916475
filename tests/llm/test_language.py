from __future__ import annotations

import random

import numpy as np
import pytest

from playcat.llm.language import UNKNOWN, codewords, identify_language, learnable, train

# Invented languages: each makes its words from syllables of its own.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "er"], "cc": ["ção", "lh", "os", "que"], "dd": ["щи", "ло", "ре", "на"]}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60))]
        rows.append((i, " ".join(words), lang))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(4).cache()


def test_held_out_texts_are_told_apart(labelled):
    model = train(labelled.where(learnable()))
    found = identify_language(labelled.where(~learnable()), model).collect()
    assert len(found) > 40
    assert sum(r.lang_pred == r.lang for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 and r.ambiguous == (r.score < 0.7) for r in found)


def test_a_prediction_depends_on_the_text_alone(spark, labelled):
    model = train(labelled)
    rows = [(1, "ka to mi", "dd", 0.5), (None, "ka to mi", None, None), (1, "ka to mi", "dd", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, score double")
    found = identify_language(docs, model).collect()
    assert [r.lang_pred for r in found] == ["aa"] * 3
    assert len({r.score for r in found}) == 1
    assert identify_language(docs.limit(0), model).count() == 0


def test_texts_without_a_letter_and_models_without_a_language(spark, labelled):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " 12 + 3!\n"), (4, "ka" * 200_000)], "doc_id int, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, train(labelled)).collect()}
    assert [found[i] for i in (1, 2, 3)] == [(UNKNOWN, 0.0)] * 3
    assert found[4][0] == "aa"
    nothing = train(labelled.where("lang is null"))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {UNKNOWN}
    one = train(labelled.where("lang = 'aa'"))
    assert [r.lang_pred for r in identify_language(docs, one).orderBy("doc_id").collect()] == [UNKNOWN] * 3 + ["aa"]


@pytest.mark.parametrize("languages", [2, 5, 6, 40])
def test_codewords_lie_apart(languages):
    code = codewords(languages)
    assert set(np.unique(code)) == {-1, 1}
    assert all((code[a] != code[b]).sum() >= (1 if languages == 2 else 3) for a in range(languages) for b in range(a))
    assert (np.abs(code.sum(axis=0, dtype=int)) < languages).all()
