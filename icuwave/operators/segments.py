"""Archive keys: parsing, listing, segment-file selection and header/data pairing.

All operators here work on file metadata (``path, modified, length``) and never touch ``content``.
Pairing groups files by (directory, segment name) in one aggregation, so a missing or extra file
affects only its own segment, whatever the listing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuwave.functions.expressions import (extension, is_segment_file, key_batch,
                                           key_directory, key_file_name, key_patient,
                                           record_name)


def parse_record_keys(files: DataFrame) -> DataFrame:
    """Adds ``batch, patient_id, file_name, record_name, ext`` derived from ``path``.

    Keys that do not fit ``1.0/p0<B>/p<NNNNNN>/<file>`` get NULL batch and patient id.
    """
    p = F.col("path")
    fname = key_file_name(p)
    return files.select("*", key_batch(p).alias("batch"), key_patient(p).alias("patient_id"),
                        fname.alias("file_name"), record_name(fname).alias("record_name"),
                        extension(fname).alias("ext"))


def list_patients(files: DataFrame) -> DataFrame:
    """Distinct ``(batch, patient_id)`` over all keys that fit the layout."""
    p = F.col("path")
    return (files.select(key_batch(p).alias("batch"), key_patient(p).alias("patient_id"))
            .where(F.col("patient_id").isNotNull()).distinct())


def filter_segment_files(files: DataFrame) -> DataFrame:
    """Keys naming a segment's data or header file: 32 characters without 'layout'."""
    return files.where(is_segment_file(F.col("path")))


def segment_files(files: DataFrame) -> DataFrame:
    """Segment data and header files with ``dir, batch, patient_id, segment, ext``."""
    p = F.col("path")
    fname = key_file_name(p)
    return (filter_segment_files(files)
            .select("*", key_directory(p).alias("dir"), key_batch(p).alias("batch"),
                    key_patient(p).alias("patient_id"), record_name(fname).alias("segment"),
                    extension(fname).alias("ext"))
            .where(F.col("ext").isin("hea", "dat")))


def segment_pairs_and_orphans(files: DataFrame) -> DataFrame:
    """One row per (directory, segment) with the lengths, times and paths of both halves."""
    hea = F.col("ext") == "hea"
    dat = F.col("ext") == "dat"
    cols = ["path", "length"] + (["modified"] if "modified" in files.columns else [])
    aggs = []
    for c in cols:
        aggs.append(F.max(F.when(hea, F.col(c))).alias(f"hea_{c}"))
        aggs.append(F.max(F.when(dat, F.col(c))).alias(f"dat_{c}"))
    return (segment_files(files.select(*cols))
            .groupBy("dir", "segment")
            .agg(F.first("batch").alias("batch"), F.first("patient_id").alias("patient_id"),
                 F.count_if(hea).alias("n_hea"), F.count_if(dat).alias("n_dat"), *aggs))


def pair_segments(files: DataFrame) -> DataFrame:
    """Segments having both a header and a data file, by patient and segment name.

    Returns ``batch, patient_id, segment, hea_length, dat_length`` plus ``hea_path, dat_path``
    (and ``hea_modified, dat_modified`` when the input has ``modified``).
    """
    g = segment_pairs_and_orphans(files).where((F.col("n_hea") > 0) & (F.col("n_dat") > 0))
    return g.drop("dir", "n_hea", "n_dat")


def pair_orphans(files: DataFrame) -> DataFrame:
    """Segment files whose partner (same folder and segment name, other extension) is absent:
    ``path, patient_id, segment, missing`` with missing = the absent kind."""
    g = segment_pairs_and_orphans(files).where((F.col("n_hea") == 0) | (F.col("n_dat") == 0))
    return g.select(F.coalesce("hea_path", "dat_path").alias("path"), "batch", "patient_id",
                    "segment",
                    F.when(F.col("n_hea") == 0, F.lit("hea")).otherwise(F.lit("dat")).alias("missing"))


def late_arrivals(files: DataFrame, max_gap_seconds: float = 3600.0) -> DataFrame:
    """Pairs whose header and data upload times differ by more than ``max_gap_seconds``.

    ``lag_seconds = hea_modified - dat_modified``, negative when the header came first.
    """
    pairs = pair_segments(files)
    lag = F.expr("timestampdiff(MICROSECOND, dat_modified, hea_modified)") / 1e6
    return (pairs.select("batch", "patient_id", "segment", "hea_modified", "dat_modified",
                         lag.alias("lag_seconds"))
            .where(F.abs(F.col("lag_seconds")) > max_gap_seconds))


def file_kind(path, file_name):
    """Kind of an archive file, first rule that applies: layout, segment data/header, numerics,
    master header, other."""
    return (F.when(path.contains("layout"), "layout")
            .when((F.length(path) == 32) & path.endswith(".dat"), "segment_data")
            .when((F.length(path) == 32) & path.endswith(".hea"), "segment_header")
            .when(file_name.endswith("n.dat") | file_name.endswith("n.hea"), "numerics")
            .when(path.endswith(".hea"), "master")
            .otherwise("other"))


def archive_usage(files: DataFrame) -> DataFrame:
    """Files and bytes per batch and file kind, over keys that fit the layout."""
    p = F.col("path")
    return (files.select(key_batch(p).alias("batch"), file_kind(p, key_file_name(p)).alias("kind"),
                         "length")
            .where(F.col("batch").isNotNull())
            .groupBy("batch", "kind")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes")))
