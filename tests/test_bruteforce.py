"""Jobs without reference SQL checked against plain-Python versions of the same rule."""

import html
import json
import random
import re
import time
import urllib.parse

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cairn.functions.encoding import percent_encode
from cairn.operators.ranking import positions_within, top_k_within


def without_tags(text):
    """The text with its entities decoded and everything between '<' and the next '>' left out."""
    out, decoded = [], html.unescape(text)
    while decoded:
        before, opened, rest = decoded.partition("<")
        out.append(before)
        inner = rest[:rest.find("<")] if "<" in rest else rest
        end = inner.find(">", 1)
        if opened and end < 0:
            out.append("<")
        decoded = rest[end + 1:] if end >= 0 else rest
    return "".join(out)


def current_source(rows):
    best = {}
    for r in rows:
        if r["side"] != "source":
            continue
        k = (r["collection"], r["id"])
        if k not in best or (-r["rev"], r["seq"]) < (-best[k]["rev"], best[k]["seq"]):
            best[k] = r
    return best


def ident(v):
    if v is None:
        return "N/A"
    try:
        o = json.loads(v)
        if isinstance(o, dict):
            return o.get("displayName")
    except ValueError:
        pass
    return v


def test_distributed_positions_match_window(spark):
    random.seed(7)
    rows = [("hot" if random.random() < 0.6 else f"g{random.randint(0, 20)}", random.randint(0, 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in positions_within(df, ["g"], order, num_slices=13).collect()}
    ref = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got == {r["id"]: r["position"] for r in ref.collect()}
    top = {r["id"]: r["rank"] for r in top_k_within(df, ["g"], order, 25, salt_cols=["id"], salt_buckets=5).collect()}
    assert top == {r["id"]: r["position"] for r in ref.where("position <= 25").collect()}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_percent_encoding_matches_urllib(spark, texts):
    texts = [t for t in texts if "\x00" not in t]
    if not texts:
        return
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [tuple(r) for r in df.select("p", percent_encode(F.col("p")),
                                       percent_encode(F.col("p"), keep_slash=True)).collect()]
    for p, full, keep in got:
        b = p.encode("utf-8", "surrogatepass")
        assert full == urllib.parse.quote(b, safe="")
        assert keep == urllib.parse.quote(b, safe="/")


def test_components_of_a_long_chain(spark):
    from cairn.operators.graph import connected_components
    n = 400
    order = list(range(1, n + 1))
    random.Random(3).shuffle(order)
    edges = [("C", order[i], order[i + 1]) for i in range(n - 1)] + [("C", 1001, 1002), ("D", 1, 2)]
    ids = [("C", i) for i in range(1, n + 1)] + [("C", 1001), ("C", 1002), ("C", 2000), ("D", 1), ("D", 2)]
    v = spark.createDataFrame(ids, "collection string, id long")
    e = spark.createDataFrame(edges, "collection string, src long, dst long")
    got = {(r[0], r[1]): r[2] for r in connected_components(v, e).collect()}
    expected = {("C", i): 1 for i in range(1, n + 1)}
    expected.update({("C", 1001): 1001, ("C", 1002): 1001, ("C", 2000): 2000, ("D", 1): 1, ("D", 2): 1})
    assert got == expected
