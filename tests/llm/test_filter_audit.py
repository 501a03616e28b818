"""Counts of every filter order against a run of each order over each document."""

import re
from collections import Counter, defaultdict
from itertools import permutations

from cairn.llm import filter_audit

DOCS = "doc_id long, source string, text string, mask string"
LABELS = "doc_id long, quality int, toxic int"


def _failed(docs, i):
    doc_id, _, text = docs[i]
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier = any((t or "") == text and d is not None and doc_id is not None and d < doc_id for d, _, t in docs)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": earlier}


def _brute_force(docs, labels):
    out = defaultdict(Counter)
    for i, (doc_id, source, _) in enumerate(docs):
        failed = _failed(docs, i)
        marks = [(q, t) for d, q, t in labels if d == doc_id and d is not None]
        for order in permutations("ABCDE"):
            gone = False
            for step, f in enumerate(order, 1):
                row = out[source or "", "".join(order), step]
                here = failed[f] and not gone
                row["redundant"] += failed[f] and gone
                gone = gone or here
                row["removed"] += here
                row["kept"] += not gone
                row["unique_fails"] += failed[f] and sum(failed.values()) == 1
                row["good_lost"] += here and any(q == 1 for q, _ in marks)
                row["toxic_lost"] += here and any(t == 1 for _, t in marks)
    shares = Counter()
    for (part, order, step), row in out.items():
        shares[part, order[step - 1]] += row["removed"]
    for (part, order, step), row in out.items():
        row["shapley"] = shares[part, order[step - 1]]
    return out


def test_all_orders_of_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", "short", "short", "SHOUT $", long, long, long, long.upper(), "a b " * 40, "a | " * 40,
             long + " #", "  é𝄞", "short", "X"]
    docs = [(i * 3 % 17, ["s1", "s2", None, ""][i % 4], t) for i, t in enumerate(texts)]
    docs += [(None, "s1", long), (None, "s1", "short"), (5, "s2", long), (5, "s2", long)]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 17, 2)] + [(4, None, 1), (4, 1, None), (None, 1, 1), (99, 1, 1)]
    got = filter_audit.audit(spark.createDataFrame([(*d, "clash") for d in docs], DOCS),
                             spark.createDataFrame(labels, LABELS)).collect()
    expected = _brute_force(docs, labels)
    assert len(got) == len(expected) == 3 * 120 * 5
    for r in got:
        counts = expected[r.part, r.filter_order, r.step]
        assert {c: r[c] for c in counts} == dict(counts), r


def test_intervals_cover_each_order_once_per_mask():
    for mask in range(1, 32):
        covered = Counter(rank for m, _, start, end in filter_audit.removal_intervals("ABCDE") if m == mask
                          for rank in range(start, end))
        assert covered == dict.fromkeys(range(120), 1)


def test_empty_table(spark):
    assert filter_audit.audit(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
