"""The operators of this package applied to the tables under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuwave.llm import (backoff_model, boilerplate_lines, byte_bpe, filter_audit, jaccard_join,
                         language_id, licenses, near_vectors, quality_rules, rp_forest, source_mix,
                         toxicity, zone_clusters)
from icuwave.llm.samples import balanced_sample
from icuwave.llm.shared import stored
from icuwave.llm.text import id_remainder
from icuwave.session import table_path

# Split pattern of the byte-level rank files.
BYTE_BPE_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                  r"""|\s+(?!\S)|\s+""")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def page_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text of every web page without the lines its host repeats: page_id, host, text,
    lines_dropped."""
    pages = _table(spark, root, "pages").select(
        "page_id", boilerplate_lines.url_host(F.col("url")).alias("host"),
        boilerplate_lines.html_text(F.col("html")).alias("text"))
    # The text is used twice, to count lines and to drop them.
    return boilerplate_lines.drop_boilerplate_lines(stored(pages, "page-text"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a stream that mixes the sources by the square root of their
    sizes: doc_id, source, mix_position."""
    docs = _table(spark, root, "documents").select("doc_id", "source")
    return source_mix.mix_sources(docs, source_mix.temperature_parts(docs))


def byte_bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE encoding of every document and its decoding, as digests: doc_id, n_tokens,
    ids_sha256 (ids in decimal, joined by blanks), decoded_sha256. The environment variable
    TOKENIZER_DIR names the folder of the rank file."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = _table(spark, root, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_column(docs, ranks, BYTE_BPE_SPLIT).drop("text")
    return byte_bpe.decode_column(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def license_matches(spark: SparkSession, root: str) -> DataFrame:
    """Documents, and lines of documents, that are a known licence or licence notice: doc_id,
    source, line, license_id, digest."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    return licenses.scan_licenses(docs, licenses.known_licenses(spark))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them: doc_id, held_out (not used
    for learning), lang_pred, score."""
    docs = _table(spark, root, "documents").select(
        "doc_id", "text", "lang", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"))
    model = language_id.train_language_model(docs.where(~F.col("held_out")).select("text", "lang"))
    return (language_id.with_language(docs.drop("lang"), model, score="score")
            .select("doc_id", "held_out", "lang_pred", "score"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones: doc_id, held_out
    (its label was not used), score, predicted (1 from a score of 0.5)."""
    docs = _table(spark, root, "documents").select(
        "doc_id", "text", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"))
    labels = (_table(spark, root, "labels").where(id_remainder(F.col("doc_id"), 5) != 0)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    return (toxicity.with_toxicity(docs, toxicity.train_toxicity(docs, labels))
            .select("doc_id", "held_out", "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of six sevenths of them: doc_id,
    held_out (not counted), n_tokens, n_known, train_tokens, base_score (single words), score."""
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    docs = _table(spark, root, "documents").select(
        "doc_id", "text", held_out.alias("held_out"), (~held_out).alias("learn"))
    return backoff_model.score_texts(docs, "learn").drop("learn")


def jaccard_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs have a Jaccard similarity of at least 0.85:
    doc_id, n_shingles, component_id."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return jaccard_join.jaccard_components(docs, size=4, percent=85)


def near_vector_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with equal label and a cosine of at least 0.93: vec_id, n_links,
    component_id, kept."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    return near_vectors.near_vector_components(vectors).select(
        "vec_id", "n_links", "component_id", "kept")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every twentieth one: query_id, rank, vec_id,
    score."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return rp_forest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


# Marked documents that the trusted word counts come from, about; with fewer, all of them.
TRUSTED_ROWS = 100_000


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents read like those marked as good: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, ratio."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    good = _table(spark, root, "labels").where("quality = 1").select("doc_id", "quality").distinct()
    # So few ids can be sent to all tasks, and no text is shuffled to meet its mark.
    trusted = balanced_sample(good, "quality", TRUSTED_ROWS, "doc_id").select("doc_id", F.lit(True).alias("trusted"))
    return quality_rules.judge_quality(
        docs, quality_rules.log_ratios(docs.join(F.broadcast(trusted), "doc_id", "left")))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in all 120 orders: part,
    filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley."""
    return filter_audit.audit_filters(_table(spark, root, "documents"), _table(spark, root, "labels")).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
        "toxic_lost", "shapley")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings around 40 centroids after five rounds: vec_id, cluster, distance, cluster_inertia,
    inertia, centroid_sha256."""
    return zone_clusters.cluster_vectors(_table(spark, root, "embeddings"))
