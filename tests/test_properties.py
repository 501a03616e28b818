"""Properties: self-reconciliation, idempotent ref plans, repartitioning, byte rules vs Python."""

import base64

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cairn.functions.encoding import is_binary, upload_payload
from cairn.operators import git

CONTROL = set(range(0, 7)) | {11} | set(range(14, 27)) | set(range(28, 32)) | {127}


def py_is_binary(b: bytes) -> bool:
    return any(x in CONTROL for x in b[:1024])


def py_payload(b: bytes):
    if not py_is_binary(b):
        try:
            return "rawText", 65001, b.decode("utf-8")
        except UnicodeDecodeError:
            pass
    return "base64encoded", -1, base64.b64encode(b).decode("ascii")


@settings(max_examples=20, deadline=None)
@given(st.lists(st.binary(max_size=1500), min_size=1, max_size=15))
def test_byte_rules_match_python(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, c binary")
    t, e, p = upload_payload(F.col("c"))
    got = {r[0]: (r[1], (r[2], r[3], r[4])) for r in df.select("i", is_binary(F.col("c")), t, e, p).collect()}
    for i, b in enumerate(blobs):
        assert got[i] == (py_is_binary(b), py_payload(b))


def test_applying_a_mirror_plan_leaves_nothing_to_do(spark, small_dir):
    repos = spark.read.parquet(f"{small_dir}/repos.parquet")
    refs = spark.read.parquet(f"{small_dir}/git_refs.parquet")
    plan = git.mirror_ref_plan(repos, refs)
    applied = (plan.where(F.col("action") != "delete")
               .select(F.col("target_repo_id").alias("repo_id"), F.lit("target").alias("side"), "ref",
                       F.col("source_object_id").alias("object_id"), F.lit(None).cast("string").alias("peeled_object_id"),
                       F.lit(None).cast("string").alias("tag_message"),
                       F.lit(None).cast("struct<name:string,email:string,date:timestamp>").alias("tagged_by"),
                       F.lit(0).cast("bigint").alias("seq")))
    after = refs.where("side = 'source'").unionByName(applied)
    actions = {r[0] for r in git.mirror_ref_plan(repos, after).select("action").distinct().collect()}
    assert actions <= {"unchanged"}


def test_results_survive_repartitioning(spark, small_dir, tmp_path):
    from cairn.plans.git_jobs import git_discovery
    base = sorted(map(tuple, git_discovery(spark, small_dir).collect()))
    copy = tmp_path / "tables"
    for name in ("repos", "git_items", "git_commits"):
        (spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(7, F.rand(11))
         .write.parquet(str(copy / f"{name}.parquet")))
    assert sorted(map(tuple, git_discovery(spark, str(copy)).collect())) == base
