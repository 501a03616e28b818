"""Text measures against plain Python; host verdicts on hosts of known failure rates."""

import re
from collections import Counter

import pytest

from cairn.llm import quality

SCHEMA = "doc_id long, source string, text string, host string"


def _measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_measures_of_odd_texts(spark):
    texts = [None, "", " \t\r\n", "one", "a b c a b c", "a a a a a", "x\n\nx\n \nx \nx", "#1 <b>   é𝄞 ß | $",
             "a b c d a b c x b c d", " lead and trail ", "w" * 100_000, "p q r " * 30_000, "long " + "n m " * 5]
    docs = spark.createDataFrame([(i, "s", t, "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: tuple(r[m] for m in quality.MEASURES) for r in quality.measure(docs).collect()}
    assert got == {i: _measures(t) for i, t in enumerate(texts)}


def _good(i: int) -> str:
    return " ".join(f"word{i}x{k}" for k in range(60))


def test_bad_hosts_fall_and_small_ones_get_the_benefit_of_the_doubt(spark):
    bad = " ".join(f"word{k} $ #" for k in range(60))
    rows = [(f"mixed{i % 20}", f"{bad} {i}" if i // 20 % 10 < 3 else _good(i)) for i in range(600)]
    rows += [("spam", f"{bad} {i}" if i < 95 else _good(i)) for i in range(100)]
    rows += [("tiny", bad), (None, _good(1)), (None, bad), (None, "few")]
    docs = spark.createDataFrame([(i if i else None, h, t, "clash") for i, (h, t) in enumerate(rows)], SCHEMA)
    out = quality.judge(docs, max_rate=0.7).collect()
    assert len(out) == len(rows)
    verdicts = Counter(((r.source or "none").rstrip("0123456789"), r.host_rule, r.base_failed, r.kept) for r in out)
    assert verdicts == {("mixed", None, False, True): len(rows) - 104, ("spam", "symbols", False, False): 100,
                        ("tiny", None, False, True): 1, ("none", None, False, True): 2, ("none", None, True, False): 1}


def test_rates_lie_between_the_host_and_the_prior(spark):
    rows = [(i, f"h{i % 10}", "few" if i % 10 < 5 and i % 3 else _good(i), "") for i in range(200)]
    rates = quality.host_rates(quality.measure(spark.createDataFrame(rows, SCHEMA)), "source").collect()
    assert {r.rule for r in rates} == set(quality.rule_failures())
    for r in rates:
        low, high = sorted((r.failures / r.n, r.prior_mean))
        assert low - 1e-12 <= r.rate <= high + 1e-12
    short = {r.host: r for r in rates if r.rule == "short"}
    assert short["h0"].rate == pytest.approx(
        (short["h0"].failures + short["h0"].prior_mean * short["h0"].prior_strength)
        / (short["h0"].n + short["h0"].prior_strength))


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], SCHEMA)).count() == 0
