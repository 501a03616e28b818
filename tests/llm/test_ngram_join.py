"""The similarity join, against all pairs of word-shingle sets.  The texts are made up for the test."""

import random

from cairn.llm.ngram_join import similarity_groups


def _set(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [word] if word else []
            word = ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute_force(texts):
    sets, root = [_set(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def _texts():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=60)
    texts = [None, "", " \n", "one", "One", "ONE two", "one\ttwo", "one two", "É one", "é one", "a b c d e", "a b c d e f"]
    for size, copies, most in ((30, 40, 4), (120, 60, 14), (200, 25, 20), (12, 20, 1), (7, 10, 1)):
        base = rng.choices(words, k=size)
        for _ in range(copies):
            new = list(base)
            for _ in range(rng.randint(0, most)):
                new[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(new[rng.choice([0, 0, 0, size // 12]):]))
    for _ in range(60):  # different texts around one shared passage
        texts.append(" ".join(rng.choices(words, k=rng.randint(5, 150)) + passage))
    texts += [texts[20]] * 15
    rng.shuffle(texts)
    return texts


def test_components_equal_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_groups(docs).collect()}
    assert got == _brute_force(texts)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, None), (3, "x")], "doc_id long, text string")
    assert sorted(tuple(r) for r in similarity_groups(docs).collect()) == [(1, 1, 1), (1, 1, 1), (2, 0, 2), (3, 1, 3)]
    assert similarity_groups(docs.limit(0)).count() == 0
