"""Ready-made runs of the corpus operators over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (backoff_scores, capture_archive, decontaminate, host_trust, jaccard_join, language_id,
                         lexical_search, main_text, personal_data, quality_rules, secret_scan, source_mix)
from vitrine.llm.shared import Scratch
from vitrine.sources.tables import read_table

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under 3-word Jaccard similarity of 0.9."""
    found = jaccard_join.similar_texts(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def _of_kind(kind: str) -> Column:
    return F.filter("findings", lambda f: f.kind == kind)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document. The table names no repository, so a document
    stands for one and its source for the owner."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"), F.col("doc_id"), F.col("source"))
    base = F.filter("findings", lambda f: f.kind.isin("assign", "access", "hex"))
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select(
        F.col("id").alias("doc_id"), *counts,
        F.sha2(secret_scan.spans(base), 256).alias("base_sha256"), secret_scan.spans(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda f: f.live)).cast("long").alias("n_live"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL_RULES and the trust of its host."""
    found = host_trust.judge_urls(read_table(spark, folder, "pages"), URL_RULES)
    return found.withColumnRenamed("id", "page_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is kept: texts under 50 words
    or with over half of the words in repeated windows fail, the others go by
    rules learned from ``labels``."""
    scratch = Scratch(spark, "quality")
    measures = scratch.keep(quality_rules.measure_texts(read_table(spark, folder, "documents")))
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    rules = quality_rules.learn_rules(scratch.keep(measures.join(labels, "id")))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return measures.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read all records back through the index."""
    archive = capture_archive.write_archive(read_table(spark, folder, "pages"))
    return archive.scan().select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                 F.col("refers_to").cast("long").alias("refers_to"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighing 3, 1, 2 in turn, takes."""
    found = source_mix.mix_sources(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies")


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Backoff score of every document under the counts of all others."""
    return backoff_scores.score_texts(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that language models never learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def language_model(spark: SparkSession, folder: str):
    """Language model learned from the documents that are not held out."""
    return language_id.train(read_table(spark, folder, "documents").where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, and whether it was held out from learning."""
    found = language_id.identify_languages(read_table(spark, folder, "documents"), language_model(spark, folder))
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"),
                        F.col("language").alias("lang_pred"), "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in every document; from a twentieth of its words on, a
    document is contaminated."""
    found = decontaminate.benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages")
    found = main_text.extract_main_text(pages, keep=["url"])
    return found.select(F.col("id").alias("page_id"), "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    found = lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.CHECKED]
    base = F.filter("findings", lambda f: f.checked)
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(secret_scan.spans(base), 256).alias("base_sha256"),
                        secret_scan.spans(F.col("findings")).alias("spans"))
