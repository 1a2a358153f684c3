"""Prepares a text corpus for training: from raw documents to mixed, tokenised ones.

Run it with ``run(spark, folder)``; the folder holds ``documents.parquet`` with the columns doc_id,
text, lang, source and n_chars. The environment variable TOKENIZER_DIR names the folder of the rank
file. Every stage is written to the folder that ``spark.checkpoint.dir`` names, so a run that loses
executors repeats tasks of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuwave.llm import boilerplate_lines, byte_bpe, jaccard_join, language_id, source_mix
from icuwave.llm.queries import BYTE_BPE_SPLIT
from icuwave.llm.shared import stored
from icuwave.session import table_path


# Probability from which a predicted language replaces the given one.
SURE = 0.9


def _send_few_texts(spark: SparkSession) -> None:
    """Lets Python workers get 1,000 rows at a time: of whole texts, Spark's default of 10,000 would
    take a worker and its executor some hundred MB. The setting stays for the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language (no text, or no letter in it) and sets ``lang`` to the
    predicted one, where that is sure or none was given; the model learns from the given ones. If no
    document has a language, there is nothing to learn from, and ``lang`` stays null."""
    _send_few_texts(spark)
    model = language_id.train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_id.with_language(docs, model, lang="_lang", score="_score")
    return (judged.where(F.col("_lang") != language_id.UNDETERMINED)
            .withColumn("lang", F.when(F.col("_score") >= SURE, F.col("_lang"))
                        .otherwise(F.coalesce("lang", "_lang"))).select(*docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that a source repeats in over a twentieth of its different documents.

    A document of such lines only keeps them, as it may be one of several near copies, of which the
    next stage leaves one."""
    cleaned = boilerplate_lines.drop_boilerplate_lines(docs, host="source", keep_emptied=True)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        *docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose sets of five-word runs overlap by 0.8 or more."""
    return jaccard_join.keep_one_per_component(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the documents in training order: part files and their rows interleave the sources in
    proportion to the square roots of their sizes."""
    mixed = source_mix.mix_sources(docs, source_mix.temperature_parts(docs))
    return mixed.orderBy("mix_position").drop("mix_position")


def in_stored_order(docs: DataFrame) -> DataFrame:
    """Sorts ``docs``, read from files, by file name and row, and adds that order as ``position``.

    Spark itself reads files by size. Part numbers have five digits or more, so longer names follow.
    """
    placed = docs.select("*", F.col("_metadata.file_name").alias("_file"),
                         F.col("_metadata.row_index").alias("_at"))
    names = sorted((r[0] for r in placed.select("_file").distinct().collect()), key=lambda n: (len(n), n))
    files = docs.sparkSession.createDataFrame(list(enumerate(names)), "_number long, _file string")
    return (placed.join(F.broadcast(files), "_file")
            .withColumn("position", F.shiftleft("_number", 40) + F.col("_at"))
            .drop("_file", "_at", "_number").orderBy("position"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE token ids of every document, in place of its text, in the order in which the
    documents are stored; ``position`` (long) increases in that order."""
    _send_few_texts(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_column(in_stored_order(docs), ranks, BYTE_BPE_SPLIT)
    return encoded.drop("text", "n_chars").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language identification", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir`` and returns the encoded corpus."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
