"""From raw documents to packed training sequences, one written table after another.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns the documents it keeps; the last one returns
the packed pieces. Rejected documents go, texts are masked, and sources are
repeated or thinned, so every stage works on what its predecessors decided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_triage.llm import line_quality, packing, personal_data, shingle_join, source_mix
from fleet_triage.llm.batches import broadcast_if_small, written
from fleet_triage.llm.queries import tokenizer_file
from fleet_triage.sources.storage import table_path

LEAST_QUALITY = 0.3
READ = ("doc_id", "text", "source")
"""The columns of documents that operators read; all others are only carried."""


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with every column renamed that an operator does not read, and the selection that restores all."""
    names = {c: c if c in READ else f"column_{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(now).alias(c) for c, now in names.items()]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose lines look good; learned from the quality labels of these documents."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    docs, columns = _set_aside(docs)
    scored = line_quality.score(docs, line_quality.train(docs, labels))
    return scored.where(F.col("quality_score") >= LEAST_QUALITY).select(*columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group linked by 80 % common five-word shingles, that with the smallest id.

    Rows are told apart by id and text, so different texts under one id are
    different documents. Those without an id come after all others.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    groups = written(shingle_join.similar_groups(docs.select(row.alias("doc_id"), "text")), "similar_groups")
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("other")).distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("again"))
    others = broadcast_if_small(written(others, "similar_to_kept"))
    left = docs.join(others, row == others["other"], "left_anti")
    repeated = broadcast_if_small(written(repeated, "repeated_rows"))
    return left.join(repeated, row == repeated["again"], "left_anti").unionByName(
        left.join(repeated, row == repeated["again"], "left_semi").dropDuplicates(["doc_id", "text"]))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.tag(docs, personal_data.train(), mask=True)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    docs, columns = _set_aside(docs)
    mixed = source_mix.mix_sources(docs)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
