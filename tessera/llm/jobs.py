"""Jobs of ``(spark, folder)`` that apply the corpus operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, disclosure, host_trust, language_id, line_chunks, packing, passages, quality_model, quality_rules, set_join
from tessera.llm.samples import held_out
from tessera.llm.store import keep_ids
from tessera.sources.tables import read_table

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model fitted on the labelled documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id", 4, 2)).select("doc_id", "quality")
    model = quality_model.train(documents, labels)
    return quality_model.score_documents(documents, model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model fitted on the documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    model = language_id.train(documents.where(~held_out("doc_id", 3, 1)))
    return language_id.predict(documents, model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "rejected")


def passages_found_again(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words and more that occur in several documents."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page, by URL rules or by the trust in its host."""
    return host_trust.judge_pages(read_table(spark, folder, "pages"), URL_RULES)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document and whether the quality rules keep it."""
    documents = read_table(spark, folder, "documents")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    cutoffs = quality_rules.choose_cutoffs(quality_rules.count_words(keep_ids(documents, good, "doc_id")))
    return quality_rules.judge(quality_rules.count_words(documents), cutoffs)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return contamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, runs of lines that occur elsewhere taken out."""
    return line_chunks.remove_repeated_chunks(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 1,024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(read_table(spark, folder, "documents"), vocabulary)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document among those that share 85 percent of their four-word shingles."""
    return set_join.similar_groups(read_table(spark, folder, "documents"), width=4, percent=85)


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and the words that reveal it in every document, as counts and spans."""
    found = disclosure.find_disclosures(read_table(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, disclosure.KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
