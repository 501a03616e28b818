"""The corpus pipeline over a small corpus that is made up for the test."""

import random

import corpus_pipeline


def test_stages_in_turn(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = {"en": "the house garden walked slowly under these trees with friends".split(),
                  "de": "das haus garten ging langsam unter diesen bäumen mit freunden".split()}
    text = lambda lang: " ".join(rng.choices(vocabulary[lang], k=60))
    docs = [(i, text(lang), lang, "made up", 0) for i, lang in enumerate(["en", "de"] * 20)]
    docs += [(100, docs[3][1], "de", "copy", 0), (101, docs[4][1] + " again", None, "near copy", 0),
             (102, None, None, None, None), (103, "12 34", "en", "no word", 0), (104, text("en") + " me@mail.example.com", "en", "x", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {*range(40), 104}
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    redacted = corpus_pipeline.redact_personal_data(spark, table, str(tmp_path))
    assert redacted.columns == table.columns
    assert redacted.where("doc_id = 104").first().text.endswith(" [EMAIL]")


def test_repeated_rows_and_rows_without_id(spark, tmp_path):
    words = "the quick brown fox jumps over a lazy dog and runs home".split()
    text = lambda seed: " ".join(random.Random(seed).choices(words, k=40))
    rows = [(1, text(1)), (1, text(1)), (1, text(2)), (2, text(1)), (None, text(3)), (None, text(4)), (None, text(4)), (None, text(1)), (5, text(5))]
    docs = spark.createDataFrame([(*r, "en", "made up", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == sorted(
        [(1, text(1)), (1, text(2)), (0, text(3)), (0, text(4)), (5, text(5))])


def test_texts_that_mix_languages(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = {"en": "the house garden walked slowly under these trees with friends".split(),
                  "de": "das haus garten ging langsam unter diesen bäumen mit freunden".split(),
                  "es": "la casa jardín caminaba despacio bajo estos árboles con amigos".split()}
    text = lambda lang, k=30: " ".join(rng.choices(vocabulary[lang], k=k))
    docs = [(i, text(lang), lang, "made up", 0) for i, lang in enumerate(["en", "de", "es"] * 15)]
    docs += [(100, " ".join(map(text, vocabulary)), None, "three languages", 0), (101, text("en", 20) + " " + text("de", 20), None, "two", 0),
             (102, "съешь ещё этих мягких французских булок да выпей чаю " * 5, None, "not learned", 0), (103, "12 34", None, "no letter", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, table, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {*range(45), 100, 101}
