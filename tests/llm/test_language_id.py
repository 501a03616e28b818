"""Language identification: exact posteriors on small chains, accuracy on held-out and on switching texts."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from cairn.llm import jobs, language_id
from cairn.llm.language_id import LanguageModel, fit, forward_backward, identify


def test_posteriors_equal_enumeration():
    rng = np.random.default_rng(0)
    lengths, transitions = [1, 5, 3, 7], rng.standard_normal((3, 3))
    scores = rng.standard_normal((sum(lengths), 3))
    for chunk in (2, 3, 128):
        forward, backward, _ = forward_backward(scores, lengths, transitions, chunk)
        got = forward * backward / (forward * backward).sum(axis=1, keepdims=True)
        at = 0
        for n in lengths:
            expected = np.zeros((n, 3))
            for path in itertools.product(range(3), repeat=n):
                start = np.exp(transitions)[:, path[0]].sum()
                p = start * np.exp(sum(scores[at + i, s] for i, s in enumerate(path))
                                   + sum(transitions[a, b] for a, b in zip(path, path[1:])))
                for i, s in enumerate(path):
                    expected[i, s] += p
            assert np.allclose(got[at:at + n], expected / expected.sum(axis=1, keepdims=True))
            at += n


def test_held_out_accuracy_and_switching_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    joined = jobs.document_languages(spark, folder).where("held_out and n_words > 3").join(docs, "doc_id")
    right, total = joined.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert total > 100 and right / total > 0.97
    model = fit(docs.where(~jobs.held_out_fold(F.col("doc_id"))))
    texts = {r.lang: r.text.split()[5:25] for r in docs.where("lang in ('en', 'fr') and n_chars > 1000").orderBy("doc_id").limit(20).collect()}
    (words,) = model.label_words([" ".join(w.strip(".,") for w in texts["en"] + texts["fr"])])
    labels = [model.languages[i] for i in words.argmax(axis=1)]
    assert labels[:12].count("en") >= 11 and labels[-12:].count("fr") >= 11


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "en", 1.0), (2, "12 34 _ ½ ²", None, 1.0), (None, "the house", "en", 1.0), (2, "a" * 50000, "en", 1.0),
                                  (3, "the house and the garden", "en", 1.0)], "doc_id long, text string, lang string, score double")
    rows = identify(docs, fit(docs)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in rows) == [(0, "en"), (1, "und"), (2, "en"), (2, "und"), (3, "en")]
    assert all(0 <= r.score <= 1 for r in rows)
    assert identify(docs.limit(0), fit(docs.limit(0))).count() == 0
    empty = identify(docs, LanguageModel([], np.zeros((1 << 18, 0)), np.zeros((0, 0)))).collect()
    assert {r.lang_pred for r in empty} == {"und"}


def test_repeated_ids_and_rows_do_not_enlarge_the_sample(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(language_id, "train", lambda texts, labels: taken.extend(zip(labels, texts)))
    rows = [(1, f"text {i}", "en") for i in range(300)] + [(1, "copy", "en")] * 300 + [(None, "le texte", "fr")] * 9
    fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=20)
    assert len(taken) == 21 and len(set(taken)) == 21
