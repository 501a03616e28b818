"""Personal data in texts: fixed forms, and identifiers discovered from their context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  These finds are the seeds of a bootstrap: the two words before a
seed induce a lexical pattern ("my phone ..."), and every identifier-like
token that the forms missed is a candidate instance of the patterns it stands
behind.  Patterns and instances score each other over a few rounds on their
bipartite graph.  Candidates behind patterns of high confidence are personal
data of the pattern's kind; wherever else they stand they are new seeds, which
induce the next patterns.

Only DataFrame functions are used.  Offsets count code points from 0, ends
are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

# The forms, written with possessive quantifiers and with look-behinds that skip hopeless starts,
# so that a long run of letters or digits takes linear time and no deep recursion.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold for its form to be searched at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Characters before a find in which its two context words are looked for.
CONTEXT_CHARS = 64
# Lengths are those that such identifiers can have: 64 and 254 characters around an '@', 40 of a number with separators.
# A word holding '@' or a spelled-out 'at', colon-separated hex groups, or digits with the usual separators.
CANDIDATE = (r"(?<!\S)(?:[^\s@]{1,64}(?:@| ?[\[(](?:at|AT)[\])] ?)[^\s@]{2,254}[\p{L}\p{N}]"
             r"|(?:[0-9A-Fa-f]{1,4}:){2,7}:?[0-9A-Fa-f]{1,4}(?!\w)|[+(]?[0-9][0-9 ().:/-]{5,38}[0-9](?!\w))")
#: Keys over which the copies of one text are spread when its finds are joined back.
PARTS = 8
# Matches placed together within one text.
CHUNK = 128
# What a text with any base form or candidate holds.
ANY_HINT = r"[0-9@]|[\[(](?:at|AT)[\])]"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digit text passes the Luhn check; every second digit from the right counts doubled."""
    right = F.reverse(digits)
    doubled = F.translate(right, "0123456789", "0246813579")
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda acc, i: acc + F.when(i % 2 == 1, F.substring(right, i, F.lit(1)))
        .otherwise(F.substring(doubled, i, F.lit(1))).cast("int"))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's form is kept."""
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _validity(kind: str) -> Callable[[Column], Column]:
    return lambda value: _valid(kind, value)


def _matches(text: Column, pattern: str, kind: str | None) -> Column:
    """Leftmost non-overlapping matches as structs (kind, start, stop, value, context).

    The text between matches gives their offsets; its last two words are the
    context ('' when there are fewer).
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    item = "struct<start:int,stop:int,value:string,gap:string>"

    def step(acc: Column, pair: Column) -> Column:
        start = (acc["stop"] + F.length(pair["gap"])).cast("int")
        stop = (start + F.length(pair["value"])).cast("int")
        match = F.struct(start.alias("start"), stop.alias("stop"), pair["value"].alias("value"),
                         F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("gap"))
        return F.struct(stop.alias("stop"), F.concat(acc["out"], F.array(match)).alias("out"))

    def chunk_step(acc: Column, chunk: Column) -> Column:
        return F.aggregate(
            chunk, F.struct(acc["stop"].alias("stop"), F.array().cast(f"array<{item}>").alias("out")), step,
            lambda done: F.struct(done["stop"].alias("stop"),
                                  F.concat(acc["out"], F.array(done["out"])).alias("out")))

    # Offsets are running sums; chunks keep appending to arrays cheap in texts with thousands of matches.
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"))
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(found) / CHUNK).cast("int")),
                         lambda i: F.slice(pairs, i * CHUNK + 1, CHUNK))
    placed = F.flatten(F.aggregate(
        chunks, F.struct(F.lit(0).alias("stop"), F.array().cast(f"array<array<{item}>>").alias("out")),
        chunk_step)["out"])
    if kind:
        placed = F.filter(placed, lambda m: _valid(kind, m["value"]))

    def with_context(m: Column) -> Column:
        words = F.filter(F.split(F.lower(m["gap"]), r"[^\p{L}]+"), lambda w: w != "")
        return F.struct(F.lit(kind).cast("string").alias("kind"), m["start"], m["stop"], m["value"],
                        F.array_join(F.slice(words, -2, 2), " ").alias("context"))

    return F.transform(placed, with_context)


SPANS = "array<struct<kind:string,start:int,stop:int,value:string,context:string>>"


def base_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind's form."""
    none = F.array().cast(SPANS)
    return F.when(text.rlike(HINTS[kind]), _matches(text, FORMS[kind], kind)).otherwise(none)


def _candidates(text: Column) -> Column:
    """Identifier-like tokens that hold no valid base form."""
    def unseen(c: Column) -> Column:
        value = c["value"]
        known = value.rlike(FORMS["email"])
        for kind in KINDS[1:]:
            known = known | F.exists(F.regexp_extract_all(value, F.lit(FORMS[kind]), F.lit(0)), _validity(kind))
        return (c["context"] != "") & ~known
    none = F.array().cast(SPANS)
    return F.when(text.rlike(ANY_HINT),
                  F.filter(_matches(text, CANDIDATE, None), unseen)).otherwise(none)


def confident_patterns(seeds: DataFrame, candidates: DataFrame, min_seeds: int = 3,
                       min_confidence: float = 0.8, rounds: int = 3) -> DataFrame:
    """(context, kind) patterns that mostly stand before personal data of that kind.

    ``seeds``: kind, context, value; ``candidates``: context, value.  A
    pattern needs ``min_seeds`` different seeds.  Its confidence is the mean
    score of the different instances it extracts: 1 for its own seeds, 0 for
    seeds of another kind, and for a candidate the chance that at least one
    of its patterns is right, from the previous round (0 in the first).
    """
    patterns = (seeds.where(F.col("context") != "").select("kind", "context", "value").distinct()
                .groupBy("kind", "context").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_seeds).select("kind", "context"))
    mentions = (seeds.select("context", "value", F.col("kind").alias("known"))
                .unionByName(candidates.select("context", "value", F.lit(None).cast("string").alias("known")))
                .distinct())
    edges = (patterns.join(mentions, "context")
             .withColumn("fixed", F.when(F.col("known").isNotNull(), (F.col("known") == F.col("kind")).cast("double")))
             .select("kind", "context", "value", "fixed").checkpoint())
    scored = edges.withColumn("score", F.coalesce("fixed", F.lit(0.0)))
    for _ in range(rounds):
        confidence = scored.groupBy("kind", "context").agg(F.avg("score").alias("confidence")).checkpoint()
        open_edges = edges.where(F.col("fixed").isNull()).join(confidence, ["kind", "context"])
        instances = open_edges.groupBy("kind", "value").agg(
            (1 - F.exp(F.sum(F.log(1 - 0.99 * F.col("confidence"))))).alias("instance"))
        scored = (edges.join(instances, ["kind", "value"], "left")
                  .withColumn("score", F.coalesce("fixed", "instance", F.lit(0.0))).drop("instance"))
    # The last confidence is the one that the rounds settled on.
    return (confidence.where(F.col("confidence") >= min_confidence)
            .groupBy("context").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind")))


def bootstrap_patterns(seeds: DataFrame, candidates: DataFrame, generations: int = 3, **scoring) -> DataFrame:
    """:func:`confident_patterns`, again with every candidate that they find as a seed, until nothing new is found.

    A candidate found behind one pattern is a seed in all of its contexts.
    ``generations`` bounds the repetitions; ``scoring`` goes to each of them.
    """
    mentions = candidates.select("context", "value").distinct().checkpoint()
    base = seeds.select("kind", "context", "value").distinct().checkpoint()
    known, size = base, 0
    for _ in range(generations):
        rest = mentions.join(known.select("context", "value"), ["context", "value"], "left_anti")
        patterns = confident_patterns(known, rest, **scoring).checkpoint()
        found = (mentions.join(patterns, "context").groupBy("value").agg(F.min("kind").alias("kind"))
                 .join(mentions, "value").select("kind", "context", "value")).checkpoint()
        if found.count() == size:
            break
        size, known = found.count(), base.unionByName(found).distinct()
    return patterns


def span_text(spans: Column) -> Column:
    """Spans as kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def _in_order(spans: Column) -> Column:
    """By kind as listed in KINDS, then by start."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(
        rank(s).alias("rank"), s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["stop"]))


def find_personal_data(docs: DataFrame, text_col: str = "text", **bootstrap) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of (kind, start, stop).

    ``base`` holds the finds by form, ``spans`` also the discovered ones,
    both by kind as in ``KINDS``, then by start.  A discovered span never
    overlaps one found by form.  A null or empty text has no spans; repeated
    rows each get theirs; columns of ``docs`` named base or spans are
    replaced.  ``bootstrap`` goes to :func:`bootstrap_patterns`.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keep = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("base", "spans")]
    found = docs.where(text.rlike(ANY_HINT)).select(F.xxhash64(text).alias("key"), text.alias("text")).select(
        "key", F.concat(*[base_spans(F.col("text"), k) for k in KINDS]).alias("base"),
        _candidates(F.col("text")).alias("candidates"))
    found = found.dropDuplicates(["key"]).checkpoint()
    seeds = found.select(F.explode("base").alias("s")).select("s.kind", "s.context", "s.value")
    candidates = found.select("key", "base", F.explode("candidates").alias("c")).select(
        "key", "base", "c.context", "c.value", "c.start", "c.stop")
    patterns = bootstrap_patterns(seeds, candidates, **bootstrap)
    clear = ~F.exists("base", lambda b: (b["start"] < F.col("stop")) & (b["stop"] > F.col("start")))
    discovered = (candidates.join(patterns, "context").where(clear)
                  .groupBy("key").agg(F.collect_list(F.struct("kind", "start", "stop")).alias("more")))
    plain = F.transform("base", lambda s: F.struct(s["kind"], s["start"], s["stop"]))
    none = F.array().cast("array<struct<kind:string,start:int,stop:int>>")
    spans = found.join(discovered, "key", "left").select(
        F.col("key").alias("_key"), _in_order(plain).alias("_base"),
        _in_order(F.concat(plain, F.coalesce("more", none))).alias("_spans"))
    # Copies of one text are spread over several keys.  Texts without any find get keys that nothing matches.
    plain_columns = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString() and f.name != text_col]
    spread = F.xxhash64(F.lit(0), *plain_columns)
    part = F.when(text.rlike(ANY_HINT), F.pmod(spread, F.lit(PARTS))).otherwise(-1 - F.pmod(spread, F.lit(1 << 30)))
    spans = spans.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    return (docs.select(*keep, F.xxhash64(text).alias("_key"), part.alias("_part")).join(spans, ["_key", "_part"], "left")
            .withColumns({"base": F.coalesce("_base", none), "spans": F.coalesce("_spans", none)})
            .drop("_key", "_part", "_base", "_spans"))


def redact(docs: DataFrame, text_col: str = "text", **bootstrap) -> DataFrame:
    """``docs`` with every found span of the text replaced by its kind in capitals, as in ``[EMAIL]``.

    Overlapping spans leave one mark.  Null texts stay null.
    """
    text = F.col(f"`{text_col}`")
    spans = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["stop"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        mark = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        clean = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["stop"]).alias("at"),
                        F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.array(clean, mark)))
                        .otherwise(acc["out"]).alias("out"))

    done = F.aggregate(spans, start, step, lambda acc: F.concat(
        F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in ("base", "spans")}
    found = find_personal_data(docs.withColumnsRenamed(own), text_col, **bootstrap)
    return (found.withColumn(text_col, F.when(F.size("spans") > 0, done).otherwise(text))
            .select([F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns]))
