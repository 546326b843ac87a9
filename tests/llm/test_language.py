"""Language identification: exact chances on short chains, and accuracy on documents held out of training."""

from __future__ import annotations

import itertools

import numpy as np

from emporia.llm import language

# Made-up sentences for the tests.
ENGLISH = "the weather was good and they went with their friends to the harbour where some ships were waiting for the morning tide"
GERMAN = "das wetter war schön und sie gingen mit ihren freunden zum hafen wo einige schiffe auf die flut am nächsten morgen warteten"


def test_chances_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    scores, transitions = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    starts = np.array([True, False, False, False, True, False, False])
    expected = np.zeros((7, 3))
    for labels in itertools.product(range(3), repeat=7):
        total = sum(scores[i, label] for i, label in enumerate(labels))
        total += sum(transitions[a, b] for i, (a, b) in enumerate(zip(labels, labels[1:])) if not starts[i + 1])
        expected[np.arange(7), labels] += np.exp(total)
    assert np.allclose(language.marginals(scores, transitions, starts), expected / expected.sum(axis=1, keepdims=True))


def test_expected_pairs_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    scores, transitions = rng.normal(size=(6, 3)), rng.normal(size=(3, 3))
    expected, whole = np.zeros((3, 3)), 0.0
    for labels in itertools.product(range(3), repeat=6):
        steps = list(zip(labels, labels[1:]))
        weight = np.exp(sum(scores[i, label] for i, label in enumerate(labels)) + sum(transitions[a, b] for a, b in steps))
        whole += weight
        for a, b in steps:
            expected[a, b] += weight
    passes = language.forward_backward(scores, transitions, np.arange(6) == 0)
    assert np.allclose(language.expected_pairs(*passes, scores, transitions), expected / whole)


def test_words_of_mixed_text_get_their_own_language():
    model = language.fit([("en", ENGLISH), ("de", GERMAN)] * 20)
    english, german = ENGLISH.split()[3:12], GERMAN.split()[4:14]
    found = model.label(" ".join(english + german + english))
    assert [word for word, _ in found] == english + german + english
    right = ["en"] * len(english) + ["de"] * len(german) + ["en"] * len(english)
    assert sum(label == want for (_, label), want in zip(found, right)) >= len(right) - 2


def test_odd_texts(spark):
    model = language.fit([("en", ENGLISH), ("de", GERMAN)] * 10)
    rows = [(1, None), (2, ""), (3, "12 + 34 = 46 !?"), (4, ENGLISH), (5, GERMAN + " " + GERMAN), (6, "schön " * 300_000), (7, "ab" * 200_000),
            (None, "我们今天早上"), (4, ENGLISH)]
    docs = spark.createDataFrame([(i, text, "x", 2.5) for i, text in rows], "doc_id long, text string, lang_pred string, score double")
    got = language.identify(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r.lang_pred for r in got}
    assert [by_id[i] for i in range(1, 7)] == ["und", "und", "und", "en", "de", "de"] and by_id[7] in model.languages


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert [(r.lang_pred, r.score) for r in language.identify(docs, model).collect()] == [("und", 0.0)]
    assert language.identify(docs.limit(0), language.fit([("en", ENGLISH)])).count() == 0


def test_accuracy_on_held_out_documents(spark, odd_dir):
    known = spark.read.parquet(f"{odd_dir}/documents.parquet").filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    found = language.document_languages(spark, odd_dir).filter("held_out").join(known, "doc_id").collect()
    assert len(found) > 100 and sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
