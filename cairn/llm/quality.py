"""Rules for text quality, judged per document and per host.

Every document is measured once.  A document that fails a base rule is
dropped for its own sake.  Beyond that, each host (a site, feed or other
origin) is judged by how often its documents fail each rule: failures are
summed per host and the rates are shrunk towards the rate of all hosts by a
beta prior fitted to the data, so that a host with three bad pages is not
condemned like one with three thousand.  Documents of a condemned host go too.

Only DataFrame functions are used; texts are read once and never shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.words import SPACE, WORD_CHAR, let, words
from cairn.session import checkpoint_dir

SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50
#: Parts over which the documents of one host are spread when verdicts are joined back.
SALTS = 32

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """Number of words that lie in a window of ``width`` words found at least twice in the text.

    Windows are compared by a 64-bit hash.  They are sorted with their
    positions, so the work grows with n log n also in very long texts.
    """
    def covered(ordered: Column) -> Column:
        twins = F.filter(F.arrays_zip(ordered.alias("a"), F.slice(ordered, 2, F.size(ordered)).alias("b")),
                         lambda p: p["a"]["h"] == p["b"]["h"])
        at = F.array_distinct(F.flatten(F.transform(twins, lambda p: F.array(p["a"]["at"], p["b"]["at"]))))
        return let(F.sort_array(at), lambda starts: F.aggregate(
            F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                       lambda here, then: F.least(F.coalesce(then - here, F.lit(width)), F.lit(width))),
            F.lit(0), lambda total, n: total + n))

    def hashes(ws: Column) -> Column:
        windows = [F.slice(ws, i + 1, F.greatest(F.size(ws) - width + 1, F.lit(0))).alias(f"w{i}")
                   for i in range(width)]
        return F.transform(F.arrays_zip(*windows), lambda w: F.xxhash64(w))

    def repeated(hs: Column) -> Column:
        placed = F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return (F.when(F.size(F.array_distinct(hs)) == F.size(hs), 0)
                .otherwise(let(F.sort_array(placed), covered)))

    return let(let(tokens, hashes), repeated).cast("long")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by its ``MEASURES`` (long); a null text has none of anything.

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR))
    tokens = words(text)
    return docs.select(
        *[c for c in docs.columns if c != text_col],
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, f"{SPACE}+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        repeated_window_words(tokens).alias("n_repeat_words"))


def rule_failures() -> dict[str, Column]:
    """The rules by name, over the columns of ``measure``; each is true where a document fails."""
    n = F.col("n_words")
    return {
        "short": n < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * n,
        "symbols": 10 * F.col("n_symbols") > n,
        "repeated_lines": 10 * F.col("n_dup_lines") > n,
        "word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n),
    }


BASE_RULES = ("short", "repetitive")


def host_rates(measured: DataFrame, host_col: str) -> DataFrame:
    """(host, rule, n, failures, rate, prior_mean, prior_strength) per host and rule.

    ``rate`` is the posterior mean of the host's failure rate.  Mean and
    strength of the beta prior are fitted per rule over all hosts by
    moments: the less hosts differ beyond chance, the stronger the prior.
    Documents without a host are left out.
    """
    rules = rule_failures()
    counts = (measured.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host"))
              .agg(F.count(F.lit(1)).alias("n"),
                   *[F.sum(failed.cast("long")).alias(name) for name, failed in rules.items()]))
    by_rule = counts.select("host", "n", F.explode(F.create_map(
        *[c for name in rules for c in (F.lit(name), F.col(name))])).alias("rule", "failures"))
    n, f = F.col("n").cast("double"), F.col("failures").cast("double")
    sums = by_rule.groupBy("rule").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("total"), F.sum(n * n).alias("squares"),
        F.sum(f).alias("failed"), F.sum(f * f / n).alias("spread"))
    mean = F.col("failed") / F.col("total")
    chance = mean * (1 - mean)
    degrees = F.col("hosts") - 1
    between = F.col("spread") - F.col("total") * mean * mean - chance * degrees
    scale = chance * (F.col("total") - F.col("squares") / F.col("total") - degrees)
    # Share of the variance that lies between hosts; the prior weighs as many documents as its odds say.
    share = F.greatest(F.lit(1e-6), F.least(F.lit(0.999), F.coalesce(F.try_divide(between, scale), F.lit(1e-6))))
    prior = sums.select("rule", mean.alias("prior_mean"), ((1 - share) / share).alias("prior_strength"))
    rate = (f + F.col("prior_mean") * F.col("prior_strength")) / (n + F.col("prior_strength"))
    return (by_rule.join(F.broadcast(prior), "rule")  # one row per rule
            .select("host", "rule", "n", "failures", rate.alias("rate"), "prior_mean", "prior_strength"))


def judge(docs: DataFrame, host_col: str = "source", text_col: str = "text", max_rate: float = 0.5) -> DataFrame:
    """``docs`` without text, with ``MEASURES``, ``base_failed``, ``host_rule`` and ``kept``.

    A document is kept if it passes the base rules and no rule fails in more
    than ``max_rate`` of its host's documents, by the shrunk rate;
    ``host_rule`` names the rule with the highest such rate, else null.
    Documents without a host are judged by themselves.  Every row returns
    once, also repeated ones and those without an id; an empty table gives
    no rows.  Other columns must not bear the names of the new ones.
    """
    checkpoint_dir(docs.sparkSession)
    rules = rule_failures()
    measured = measure(docs, text_col).checkpoint()
    condemned = (host_rates(measured, host_col).where(F.col("rate") > max_rate)
                 .groupBy("host").agg(F.max_by("rule", F.struct("rate", "rule")).alias("host_rule"))
                 .select(F.col("host").alias("_host"), "host_rule",
                         F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")))
    # A large host's documents spread over all salts instead of meeting in one task.
    salt = F.pmod(F.xxhash64(*measured.columns), F.lit(SALTS))
    base_failed = reduce(or_, [rules[name] for name in BASE_RULES])
    return (measured.join(condemned, (F.col(host_col) == F.col("_host")) & (salt == F.col("_salt")), "left")
            .select(*measured.columns, "host_rule", base_failed.alias("base_failed"),
                    (~base_failed & F.col("host_rule").isNull()).alias("kept")))
