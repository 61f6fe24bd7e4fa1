"""Secret scans against Python's regular expressions.  All credentials are made up for the test."""

import hashlib
import re
import time

from ribbon.llm.secrets import find, secret_scan, span_list
from pyspark.sql import functions as F

PATTERNS = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}
LIVE = "xK9dPq2LmZ7vRt4WbN8s"
EXAMPLE = "EXAMPLEkey0123456789abcXYZ"


def expected(text):
    found = [(m.start(), k, name, m.end()) for k, (name, (p, ok)) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if ok(m)]
    return ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(found))


def rows():
    key, digits = "AKIA" + "Q7" * 8, "0a1b2c3d4e5f6a7b"
    texts = [
        None, "", f"é😀 ToKeN = \"{digits}\" and {key}", "secret:token:abcdefghijklmnop", "password=short passwd='long.enough=value'",
        f"{digits}{digits} AKIAAKIA{key}", "api_key: " + "z" * 5000, f"😀{digits}" * 300, "token = = nothing", f"send {LIVE} now", f"see {EXAMPLE}", f"or {EXAMPLE}.",
    ]
    return [(i, t, f"s{i % 5}") for i, t in enumerate(texts)]


def test_spans_by_form_and_by_owner(spark):
    data = rows() + rows()[:3]
    found = find(spark.createDataFrame(data, "doc_id long, text string, source string"))
    got = found.select("doc_id", span_list("base").alias("base"), span_list("spans").alias("spans")).collect()
    texts = {i: t for i, t, _ in data}
    assert len(got) == len(data)
    for r in got:
        assert r.base == expected(texts[r.doc_id]), r.doc_id
    spans = {r.doc_id: r.spans for r in got}
    assert spans[9] == f"live:5:{5 + len(LIVE)}"
    assert spans[10] == spans[11] == ""  # several owners have it: a copied example


def test_a_live_key_in_many_copies_of_one_owner(spark):
    data = [(i, f"copy {i}: send {LIVE} now, password=made.up.value", "one") for i in range(9)] + [(9, "password=made.up.value", "two"), (10, "nothing", "two")]
    got = {r.doc_id: r for r in find(spark.createDataFrame(data, "doc_id long, text string, source string")).withColumn("spans", span_list("spans")).collect()}
    for i in range(9):
        assert got[i].spans.startswith(f"live:13:{13 + len(LIVE)},assign:") and got[i].repositories == [9, 10] and got[i].n_shared == 1
    assert got[9].repositories == [10] and got[10].repositories == []


def test_a_text_with_very_many_matches(spark):
    many = [f"0a1b2c3d4e5f6a7b {LIVE}{i:06d} token={LIVE}{i:06d}" for i in range(40_000)]
    texts = [" ".join(many), "é " + "0a1b2c3d4e5f6a7b " * 7]
    begun = time.monotonic()
    got = {r.doc_id: r for r in find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("s"))).select("doc_id", span_list("base").alias("base"), F.size(F.filter("spans", lambda s: s["kind"] == 3)).alias("live")).collect()}
    assert time.monotonic() - begun < 120  # comparing all with all takes far longer
    assert [got[i].base for i in (0, 1)] == [expected(t) for t in texts]
    assert [got[i].live for i in (0, 1)] == [40_000, 0]  # the assigned values aren't reported twice


def test_whole_table(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = secret_scan(spark, small_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.base_sha256 == hashlib.sha256(expected(texts[r.doc_id]).encode()).hexdigest()


def test_counts_by_form(spark, tmp_path):
    spark.createDataFrame(rows(), "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in secret_scan(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows())
    for i, text, _ in rows():
        forms = [span.split(":")[0] for span in expected(text).split(",")]
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(forms.count(name) for name in PATTERNS), i


def test_no_python_in_the_plan(spark, small_dir):
    plan = secret_scan(spark, small_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert find(spark.createDataFrame([], "doc_id long, text string, source string")).select(F.size("spans")).count() == 0
