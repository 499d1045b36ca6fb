"""Vector search, WARC archives, URL rules and the whole pipeline on small tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from fleet_triage.llm import nearest, url_rules, warc


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = np.repeat(rng.normal(size=(100, 8)), 3, axis=0)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    values = np.floor(256 * vectors).astype(np.int64)
    expected = []
    for q in range(0, 300, 50):
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q]
        expected += [(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(best[:5])]
    found = nearest.top_k(table, (F.col("vec_id") % 50 == 0) & (F.col("vec_id") < 900))
    assert sorted(map(tuple, found.collect())) == expected
    assert nearest.top_k(table.limit(0), F.lit(True)).count() == 0


def test_queries_are_not_copied_to_groups_of_candidates(spark, capsys):
    rows = [(i, [float(i % 7), float(i % 5), 1.0]) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.top_k(table, F.col("vec_id") % 20 == 0)
    found.explain()
    assert "Generate explode" not in capsys.readouterr().out
    expected = sorted(map(tuple, found.collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many queries
    try:
        assert sorted(map(tuple, nearest.top_k(table, F.col("vec_id") % 20 == 0).collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_repeated_query_ids_are_asked_by_a_usable_vector(spark):
    rows = [(1, None), (1, [float("nan"), 1.0]), (1, [2.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])]
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame(order, "vec_id long, embedding array<double>").coalesce(1)
        found = nearest.top_k(table, F.col("vec_id") == 1, k=1).collect()
        assert [tuple(r) for r in found] == [(1, 1, 2, 65536)]


def test_large_and_empty_vectors_are_scored_exactly(spark):
    rows = [(1, [1e8, 0.0]), (2, [1.0, 1.0]), (3, [2.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("kept"))
    found = nearest.top_k(table, F.col("vec_id") == 1, k=2).collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 13_107_200_000_000), (1, 2, 2, 6_553_600_000_000)]
    empty = spark.createDataFrame([(1, []), (2, [])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, nearest.top_k(empty, F.lit(True)).collect())) == [(1, 1, 2, 0), (2, 1, 1, 0)]


def test_archives_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame(
        [(1, "http://a.example/", "same"), (2, "http://b.example/\r\nX: 1", "same"), (3, None, None), (4, "u", ""),
         (5, "http://c.example/é", "a\r\n\r\nb" * 50_000)], "page_id long, url string, html string")
    folder = f"{scratch_dir}/archives"
    warc.write_warc(warc.archive_records(pages), folder)
    records = {r["record_id"]: r for r in warc.read_warc(spark, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in records.items()} == {
        "urn:page:1": ("revisit", "urn:page:2"), "urn:page:2": ("response", None),
        "urn:page:3": ("revisit", "urn:page:4"), "urn:page:4": ("response", None), "urn:page:5": ("response", None)}
    assert bytes(records["urn:page:5"]["payload"]).decode() == "a\r\n\r\nb" * 50_000
    assert records["urn:page:1"]["payload_bytes"] == 4 and records["urn:page:1"]["payload"] is None
    assert records["urn:page:1"]["payload_digest"] == warc.payload_digest(b"same")
    heads = warc.read_warc(spark, folder, "record_id string, record_type string").where("record_type = 'revisit'")
    assert heads.count() == 2


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = ["http://A.Example.com/en/1?x#y", "http://www.example.com/en/2", "http://notexample.com/en/", "x", None,
            "http://example.com", "http://org?a://b/c", "://h#/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [tuple(r)[1:] for r in url_rules.judge(pages, rules).orderBy("page_id").collect()]
    assert found == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("notexample.com", "/en/", "com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("example.com", "", None, "allow"), ("org", "", None, "allow"), ("h", "", None, "allow")]
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_url_rules_learn_from_labelled_documents(spark):
    urls = [f"http://{'bad' if i % 2 else 'good'}.example.org/en/{i}.html" for i in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)], "doc_id long, quality int")
    found = url_rules.judge(pages, [("allow", "com/")], labels).collect()
    assert {r["page_id"] for r in found if r["verdict"] == "block"} == set(range(1, 400, 2))


def test_mined_rules_match_whole_combinations(spark):
    rows = [(i, ["a", "b"] if i % 2 else ["a", f"c{i % 3}"], "block" if i % 2 else "allow") for i in range(400)]
    rules = url_rules.mine(spark.createDataFrame(rows, "page_id long, tokens array<string>, verdict string"))
    assert rules == [frozenset({"b"})]
    tokens = spark.createDataFrame([(["a", "b"],), (["a"],), ([],)], "tokens array<string>")
    both = [frozenset({"a", "b"})]
    assert [r[0] for r in tokens.select(url_rules.matches(F.col("tokens"), both)).collect()] == [True, False, False]


def test_similar_documents_are_told_apart_by_id_and_text(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (2, b), (3, b + " end"), (None, c), (None, c), (None, a), (4, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (None, c), (4, None), (5, None)], key=str)


def test_stages_keep_columns_that_share_a_name_with_their_own(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(40)
    for name in ("quality", "labelled", "quality_score", "size", "copies", "copy", "own_size"):
        docs = docs.withColumn(name, F.lit("kept"))
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.mix_sources):
        found = stage(spark, docs, tables)
        assert found.columns == docs.columns and found.count() > 0
        assert found.where("quality_score <> 'kept' OR size <> 'kept' OR copies <> 'kept' OR copy <> 'kept'").isEmpty()


def test_pipeline_keeps_good_documents_once(spark, data_dir):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns
    packed = corpus_pipeline.run(spark, tables)
    assert packed.select("doc_id").distinct().count() > 400
