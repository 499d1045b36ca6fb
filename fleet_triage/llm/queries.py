"""The corpus operators applied to whole tables of a folder, each returning its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_triage.llm import (
    edit_fingerprint,
    language,
    line_quality,
    nearest,
    packing,
    personal_data,
    shingle_join,
    source_mix,
    token_files,
    url_rules,
    warc,
)
from fleet_triage.llm.batches import written
from fleet_triage.llm.words import word_count
from fleet_triage.sources.storage import new_output_dir, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of each document, sources weighing 5, 2, 1 in turn, at most three copies."""
    docs = _table(spark, tables_dir, "documents")
    sized = written(docs.select("doc_id", "source", word_count("text").alias("size")), "document_sizes")
    return source_mix.sampled_copies(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def _page_id(urn: str) -> Column:
    return F.regexp_extract(urn, r"^urn:page:(-?\d+)$", 1).try_cast("long")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page as its WARC record says after the archives are written and read back."""
    folder = new_output_dir(spark, "page_archive")
    warc.write_warc(warc.archive_records(_table(spark, tables_dir, "pages")), folder)
    records = warc.read_warc(spark, folder).where(F.col("record_type").isin("response", "revisit"))
    return records.select(_page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          _page_id("refers_to").alias("refers_to"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = language.in_fold("doc_id", 4, 2)
    languages = language.train(docs.where(~held_out))
    return language.identify(docs, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the documents is held out of learning."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = language.in_fold("doc_id", 5, 0)
    model = line_quality.train(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = line_quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern spans, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    tagged = personal_data.tag(docs, personal_data.train())
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return tagged.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens cut and packed into sequences of at most 2048."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file())


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files, after they are written and read back."""
    folder = new_output_dir(spark, "token_archive")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited version's and the next document's, and its near copies."""
    compared = edit_fingerprint.compare_with_edits(_table(spark, tables_dir, "documents"))
    return edit_fingerprint.near_copies(written(compared, "fingerprints"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best other vectors, by inner product of 256 levels, for every fiftieth vector."""
    return nearest.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which explicit rule."""
    return url_rules.judge(_table(spark, tables_dir, "pages"), URL_RULES, _table(spark, tables_dir, "labels"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 90 % common three-word shingles."""
    return shingle_join.similar_groups(_table(spark, tables_dir, "documents"), n=3, percent=90)
