"""Personal data, against a plain scanner.  All names, numbers and addresses here are made up for the test."""

import random
import re

from cairn.llm.pii import KINDS, find_personal_data, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _kept(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _plain_spans(text: str | None) -> list[tuple]:
    return [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PLAIN[k], text or "") if _kept(k, m[0])]


def _find(spark, texts, **kw):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = find_personal_data(docs, **kw).select("doc_id", "base", "spans").collect()
    assert len(rows) == len(texts)
    return {r.doc_id: ([tuple(s) for s in r.base], [tuple(s) for s in r.spans]) for r in rows}


def test_forms_equal_a_plain_scanner(spark):
    rng = random.Random(3)
    parts = ["a@b.c", "x.y+z@mail-1.example.com", "_d@e.f", "10.0.0.255", "1.2.3.256", "0001.2.3.4.5.6.7.8", "+1 (377) 555-0271",
             "+12", "4539 1488 0343 6467", "4539148803436467", "4539148803436468", "é", "😀", " ", " ", "-", ".", "@",
             "+", "7", "\n", "word", "a@b", "..", "99999999999999999999"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)]
    texts += [None, "", "a@b.c_d@e.f", "1" * 30000, "a" * 30000, "a.b@" * 900, "1.2.3.4 " * 300, texts[0]]
    for i, (base, spans) in _find(spark, texts).items():
        assert base == _plain_spans(texts[i]), texts[i][:200]
        assert set(base) <= set(spans)


def test_patterns_discover_identifiers_that_the_forms_miss(spark):
    seeds = [f"Please call my office phone +1 555 010 {1000 + i} today." for i in range(8)]
    clean = [f"We sold in total {100000 + i} pieces of it, in total +1 555 020 {1000 + i} no." for i in range(4)]
    clean += [f"We sold in total {200000 + i} pieces." for i in range(8)]
    unseen = "Or call my office phone (555) 010-7777 at night."
    found = _find(spark, [*seeds, *clean, unseen])
    base, spans = found[len(seeds) + len(clean)]
    at = unseen.index("(555)")
    assert base == [] and spans == [("phone", at, at + len("(555) 010-7777"))]
    for i in range(len(seeds) + len(clean)):
        assert found[i][0] == found[i][1]


def test_discoveries_are_the_seeds_of_further_patterns(spark):
    seeds = [f"Please call my office phone +1 555 010 {1000 + i} today." for i in range(8)]
    numbers = [f"(555) 010-{7000 + i}" for i in range(5)]
    # The numbers stand behind the known words once; elsewhere only "my mobile" tells what they are.
    links = [f"Or call my office phone {n} at night." for n in numbers] + [f"Reach my mobile {n} instead." for n in numbers]
    unseen = "Reach my mobile (555) 010-9999 instead."
    texts = [*seeds, *links, unseen]
    assert _find(spark, texts, generations=1)[len(texts) - 1][1] == []
    at = unseen.index("(555)")
    assert _find(spark, texts)[len(texts) - 1][1] == [("phone", at, at + len("(555) 010-9999"))]


def test_redaction(spark):
    docs = spark.createDataFrame([(1, "é a@b.cd, 10.0.0.1!", None), (2, None, 5), (3, "clean", 6)],
                                 "doc_id long, text string, base int")
    rows = {r.doc_id: r for r in redact(docs).collect()}
    assert rows[1].text == "é [EMAIL], [IP]!" and rows[2].text is None and rows[3].text == "clean"
    assert rows[3].base == 6


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
