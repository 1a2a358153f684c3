"""Jobs over the waveform archive and the outcome table, each a function of ``(spark, root)``.

``root`` is the folder holding the tables (``record_files``, ``patients``, ``patient_records``).
Metadata jobs read only ``path, modified, length``.  Jobs that need bytes read header content for
header keys and data content for data keys, and join data bytes only to segments that the header
side has already found decodable, broadcasting that side when its size allows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuwave.functions.expressions import is_segment_file
from icuwave.operators import cohorts as co
from icuwave.operators import decode as dec
from icuwave.operators import headers as hd
from icuwave.operators import segments as sg
from icuwave.operators import timeline as tl
from icuwave.operators.beats import detect_beats as detect
from icuwave.session import cut_lineage, spread_small_scan
from icuwave.sources.archive import (ALL_BATCHES, ArchiveFolder, ArchiveTable, PackedArchive,
                                     read_outcomes, read_record_files)
from icuwave.sources.archive import scan_record_files as scan_files

Archive = ArchiveTable | ArchiveFolder | PackedArchive

# Reference SQL (DuckDB) over the table views, used by the tests of the metadata jobs.
ARCHIVE_PATIENTS_SQL = r"""
SELECT DISTINCT CAST(regexp_extract(path, '^1\.0/p0([0-9])/p([0-9]{6})/([^/]+)$', 1) AS INT) AS batch,
       CAST(regexp_extract(path, '^1\.0/p0([0-9])/p([0-9]{6})/([^/]+)$', 2) AS INT) AS patient_id
FROM record_files
WHERE regexp_matches(path, '^1\.0/p0([0-9])/p([0-9]{6})/([^/]+)$')
"""

SEGMENT_PAIRS_SQL = r"""
WITH f AS (
  SELECT path, length,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir,
         CAST(regexp_extract(path, '^1\.0/p0([0-9])/p([0-9]{6})/([^/]+)$', 1) AS INT) AS batch,
         CAST(regexp_extract(path, '^1\.0/p0([0-9])/p([0-9]{6})/([^/]+)$', 2) AS INT) AS patient_id,
         split_part(regexp_extract(path, '[^/]*$', 0), '.', 1) AS segment,
         regexp_extract(path, '\.([^.]*)$', 1) AS ext
  FROM record_files
  WHERE length(path) = 32 AND strpos(path, 'layout') = 0)
SELECT h.batch, h.patient_id, h.segment, h.length AS hea_length, d.length AS dat_length
FROM f h JOIN f d ON h.dir = d.dir AND h.segment = d.segment
WHERE h.ext = 'hea' AND d.ext = 'dat'
"""

SEGMENT_ORPHANS_SQL = r"""
WITH f AS (
  SELECT path,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir,
         CAST(regexp_extract(path, '^1\.0/p0([0-9])/p([0-9]{6})/([^/]+)$', 2) AS INT) AS patient_id,
         split_part(regexp_extract(path, '[^/]*$', 0), '.', 1) AS segment,
         regexp_extract(path, '\.([^.]*)$', 1) AS ext
  FROM record_files
  WHERE length(path) = 32 AND strpos(path, 'layout') = 0)
SELECT a.path, a.patient_id, a.segment, CASE WHEN a.ext = 'hea' THEN 'dat' ELSE 'hea' END AS missing
FROM f a
WHERE a.ext IN ('hea', 'dat')
  AND NOT EXISTS (SELECT 1 FROM f b WHERE b.dir = a.dir AND b.segment = a.segment
                  AND b.ext IN ('hea', 'dat') AND b.ext <> a.ext)
"""

OUTCOME_DUPLICATES_SQL = r"""
SELECT subject_id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM patients q WHERE q.subject_id = p.subject_id)) AS n_distinct,
       count(DISTINCT coalesce(expire_flag, -1)) > 1 AS conflicting
FROM patients p GROUP BY subject_id HAVING count(*) >= 2
"""

ARCHIVE_USAGE_SQL = r"""
SELECT CAST(regexp_extract(path, '^1\.0/p0([0-9])/p([0-9]{6})/([^/]+)$', 1) AS INT) AS batch,
       CASE WHEN strpos(path, 'layout') > 0 THEN 'layout'
            WHEN length(path) = 32 AND suffix(path, '.dat') THEN 'segment_data'
            WHEN length(path) = 32 AND suffix(path, '.hea') THEN 'segment_header'
            WHEN suffix(path, 'n.dat') OR suffix(path, 'n.hea') THEN 'numerics'
            WHEN suffix(path, '.hea') THEN 'master' ELSE 'other' END AS kind,
       count(*) AS n_files, sum(length) AS n_bytes
FROM record_files
WHERE regexp_matches(path, '^1\.0/p0([0-9])/p([0-9]{6})/([^/]+)$')
GROUP BY ALL
"""


KEY = r"'^1\.0/p0([0-9])/p([0-9]{6})/([^/]+)$'"

PARSED_KEYS_SQL = rf"""
SELECT path,
       CASE WHEN regexp_matches(path, {KEY}) THEN CAST(regexp_extract(path, {KEY}, 1) AS INT) END AS batch,
       CASE WHEN regexp_matches(path, {KEY}) THEN CAST(regexp_extract(path, {KEY}, 2) AS INT) END AS patient_id,
       regexp_extract(path, '[^/]*$', 0) AS file_name,
       split_part(regexp_extract(path, '[^/]*$', 0), '.', 1) AS record_name,
       CASE WHEN strpos(regexp_extract(path, '[^/]*$', 0), '.') > 0
            THEN regexp_extract(path, '\.([^.]*)$', 1) END AS ext
FROM record_files
"""

SEGMENT_FILES_SQL = """
SELECT path, length FROM record_files WHERE length(path) = 32 AND strpos(path, 'layout') = 0
"""

COHORTS_SQL = f"""
SELECT batch, patient_id, CASE WHEN batch <= 5 THEN 'train' ELSE 'score' END AS cohort
FROM ({ARCHIVE_PATIENTS_SQL}) WHERE batch <= 7
"""

OUTCOME_LABELS_SQL = """
SELECT CAST(subject_id AS INT) AS patient_id, min(expire_flag) AS label
FROM patients GROUP BY subject_id
"""

LABELLED_COHORTS_SQL = f"""
SELECT c.batch, c.patient_id, c.cohort, l.label
FROM ({COHORTS_SQL}) c LEFT JOIN ({OUTCOME_LABELS_SQL}) l USING (patient_id)
WHERE c.cohort = 'score' OR l.label IS NOT NULL
"""

UNLABELLED_PATIENTS_SQL = f"""
SELECT a.batch, a.patient_id,
       CASE WHEN p.n IS NULL THEN 'absent' ELSE 'null_flag' END AS reason
FROM ({ARCHIVE_PATIENTS_SQL}) a
LEFT JOIN (SELECT subject_id, count(*) AS n, count(expire_flag) AS n_flag
           FROM patients GROUP BY subject_id) p ON p.subject_id = a.patient_id
WHERE p.n IS NULL OR p.n_flag = 0
"""

OUTCOMES_WITHOUT_FILES_SQL = f"""
SELECT DISTINCT subject_id FROM patients
WHERE subject_id IS NOT NULL
  AND subject_id NOT IN (SELECT patient_id FROM ({ARCHIVE_PATIENTS_SQL}))
"""

LATE_PAIRS_SQL = rf"""
WITH f AS (
  SELECT path, modified,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir,
         CAST(regexp_extract(path, {KEY}, 1) AS INT) AS batch,
         CAST(regexp_extract(path, {KEY}, 2) AS INT) AS patient_id,
         split_part(regexp_extract(path, '[^/]*$', 0), '.', 1) AS segment,
         regexp_extract(path, '\.([^.]*)$', 1) AS ext
  FROM record_files
  WHERE length(path) = 32 AND strpos(path, 'layout') = 0)
SELECT h.batch, h.patient_id, h.segment, h.modified AS hea_modified, d.modified AS dat_modified,
       (epoch_us(h.modified) - epoch_us(d.modified)) / 1e6 AS lag_seconds
FROM f h JOIN f d ON h.dir = d.dir AND h.segment = d.segment
WHERE h.ext = 'hea' AND d.ext = 'dat' AND abs(epoch_us(h.modified) - epoch_us(d.modified)) > 3600e6
"""

def _files(spark, root, batches=None, columns=("path", "modified", "length")):
    return read_record_files(spark, root, columns, batches)


def list_patients(spark: SparkSession, root: str) -> DataFrame:
    """Every patient with at least one file, with its batch."""
    return sg.list_patients(_files(spark, root, columns=("path",)))


def scan_record_files(spark: SparkSession, root: str,
                      batches: Iterable[int] = ALL_BATCHES) -> DataFrame:
    """The objects of the chosen batches with their derived ids and bytes."""
    return scan_files(spark, root, batches)


def parse_record_key(spark: SparkSession, root: str) -> DataFrame:
    """Batch, patient id, file name, record name and extension of every key."""
    return sg.parse_record_keys(_files(spark, root, columns=("path",)))


def filter_segment_files(spark: SparkSession, root: str) -> DataFrame:
    """Keys naming a segment's data or header file, with their lengths."""
    return sg.filter_segment_files(_files(spark, root, columns=("path", "length")))


def pair_segments(spark: SparkSession, root: str) -> DataFrame:
    """Header/data pairs by patient and segment name."""
    return sg.pair_segments(_files(spark, root, columns=("path", "length"))).select(
        "batch", "patient_id", "segment", "hea_length", "dat_length")


def pair_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Segment files whose partner is missing."""
    return sg.pair_orphans(_files(spark, root, columns=("path", "length"))).select(
        "path", "patient_id", "segment", "missing")


def late_arrivals(spark: SparkSession, root: str, max_gap_seconds: float = 3600.0) -> DataFrame:
    """Pairs whose halves were uploaded more than ``max_gap_seconds`` apart."""
    return sg.late_arrivals(_files(spark, root), max_gap_seconds)


def archive_usage_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per batch and file kind."""
    return sg.archive_usage(_files(spark, root, columns=("path", "length")))


def split_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Archive patients of the training (0-5) and scoring (6-7) batches."""
    return co.split_cohorts(list_patients(spark, root))


def read_patients(spark: SparkSession, root: str) -> DataFrame:
    """One outcome label per subject; contradictory duplicates fail the job."""
    return co.outcome_labels(read_outcomes(spark, root))


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """Cohort patients with their labels (training: labelled only)."""
    return co.attach_labels(split_cohorts(spark, root), read_patients(spark, root))


def patients_without_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Archive patients the outcome table cannot label."""
    return co.patients_without_outcome(list_patients(spark, root), read_outcomes(spark, root))


def outcome_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Subjects with repeated outcome rows."""
    return co.outcome_duplicates(read_outcomes(spark, root))


def outcomes_without_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Subjects of the outcome table without archive files."""
    return co.outcomes_without_recordings(read_outcomes(spark, root), list_patients(spark, root))


# --- headers and decoding ---------------------------------------------------------------------

def catalog_from_files(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Segment catalog from file metadata (``path, length[, modified]``) and header bytes
    (``path, content`` of header keys): pairs, parsed headers, common format, decode status."""
    return hd.with_decode_status(hd.parse_segment_headers(sg.pair_segments(files), headers))


def archive_catalog(archive: Archive, batches: Iterable[int] | None = None) -> DataFrame:
    """Every header/data pair of an archive with its parsed header, common format and decode status.

    Opens headers only; data files contribute their length.
    """
    return catalog_from_files(archive.files(batches), archive.contents("hea", batches))


def segment_catalog(spark: SparkSession, root: str,
                    batches: Iterable[int] | None = None) -> DataFrame:
    """:func:`archive_catalog` of the archive table under ``root``."""
    return archive_catalog(ArchiveTable(spark, root), batches)


def segment_inputs(archive: Archive, segments: DataFrame,
                   batches: Iterable[int] | None = None) -> DataFrame:
    """What the decoder needs of the given decodable segments: bytes beside header fields.

    A packed archive has both in one row, so nothing is joined or moved; it then gives all usable
    segments of the batches.
    """
    if isinstance(archive, PackedArchive):
        rows = archive.segments(batches).where("header is not null and data is not null").select(
            "*", F.col("data_length").alias("dat_length"), F.col("data").alias("content"))
        header = hd.parse_header_text(F.decode(F.col("header"), "ISO-8859-1"))
        kept = ["batch", "patient_id", "segment", "dat_length", "content"]
        parsed = hd.with_header_fields(rows.select(*kept, header.alias("hp")), F.col("hp"), kept)
        return tl.usable_segments(hd.with_decode_status(parsed))
    return join_segment_bytes(archive.contents("dat", batches), segments)


def join_segment_bytes(data: DataFrame, segments: DataFrame) -> DataFrame:
    """Data bytes (``path, content`` of data keys) joined to the header fields of ``segments``.

    The segment side is narrow and broadcast when its row count is small enough; otherwise both
    sides are shuffled on the data path.
    """
    meta = segments.select(F.col("dat_path").alias("path"), "batch", "patient_id", "segment",
                           "fs", "n_sig", "sig_len", "fmt", "channels")
    return spread_small_scan(data.select("path", "content"), "path").join(meta, "path")


def decode_inputs(spark: SparkSession, root: str, segments: DataFrame,
                  batches: Iterable[int] | None = None) -> DataFrame:
    """:func:`segment_inputs` of the archive table under ``root``."""
    return segment_inputs(ArchiveTable(spark, root), segments, batches)


def parse_segment_headers(spark: SparkSession, root: str) -> DataFrame:
    """Parsed header of every pair (NULL fields and error = 'header' when it does not parse)."""
    c = segment_catalog(spark, root)
    return c.select("batch", "patient_id", "segment", "n_sig", "fs", "sig_len",
                    hd.public_channels(F.col("channels")).alias("channels"), "error")


def drop_short_segments(spark: SparkSession, root: str, min_len: int = hd.MIN_SEGMENT_LENGTH) -> DataFrame:
    """Parsed segments of at least ``min_len`` samples, judged from the header."""
    return hd.drop_short_segments(segment_catalog(spark, root), min_len).select(
        "batch", "patient_id", "segment", "sig_len")


def decode_errors(spark: SparkSession, root: str) -> DataFrame:
    """Pairs that cannot be decoded, with the first reason that applies."""
    return segment_catalog(spark, root).where(F.col("reason").isNotNull()).select(
        "batch", "patient_id", "segment", "reason", "dat_length")


def _decodable(spark, root, batches=None):
    c = cut_lineage(segment_catalog(spark, root, batches)).where(F.col("reason").isNull())
    return decode_inputs(spark, root, c, batches)


def decode_waveforms(spark: SparkSession, root: str) -> DataFrame:
    """Physical samples per segment and channel, NaN where missing."""
    return dec.decode_waveforms(_decodable(spark, root)).drop("name")


def fill_missing_samples(spark: SparkSession, root: str) -> DataFrame:
    """Decoded channels with missing samples set to 0."""
    return dec.fill_missing_samples(decode_waveforms(spark, root))


def select_lead(spark: SparkSession, root: str, channel: int = 0) -> DataFrame:
    """The heart-rate channel of every decoded segment, with its signal name."""
    return dec.select_lead(dec.fill_missing_samples(
        dec.decode_waveforms(_decodable(spark, root), channel=channel)), channel)


def verify_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Header checksum and initial-value checks per decoded channel."""
    return dec.channel_summaries(_decodable(spark, root)).select(
        "batch", "patient_id", "segment", "channel", "checksum_ok", "initial_ok")


def segment_signal_quality(spark: SparkSession, root: str) -> DataFrame:
    """Completeness and range per decoded channel."""
    return dec.channel_summaries(_decodable(spark, root)).select(
        "batch", "patient_id", "segment", "channel", "name", "n_samples", "n_missing", "flat",
        "min_value", "max_value")


def channel_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Signals the archive carries, how often each is channel 0 and the samples they span."""
    return hd.channel_inventory(segment_catalog(spark, root))


# --- timelines --------------------------------------------------------------------------------

def segment_timeline(spark: SparkSession, root: str, batches: Iterable[int] | None = None,
                     capped: bool = True) -> DataFrame:
    """Usable segments with their offsets; scoring batches capped at 15 hours when ``capped``."""
    t = tl.concat_segments(tl.usable_segments(cut_lineage(segment_catalog(spark, root, batches))))
    return tl.cap_observation(t) if capped else t


def concat_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each usable segment with its starting offset on the patient timeline."""
    return segment_timeline(spark, root, capped=False).select(
        "batch", "patient_id", "segment", "sig_len", "offset")


def cap_observation(spark: SparkSession, root: str, period: int = tl.PERIOD) -> DataFrame:
    """Scoring-cohort segments read before the timeline passes 15 hours."""
    # The offsets use the catalog twice; stored, its headers are parsed once.
    t = tl.concat_segments(tl.usable_segments(cut_lineage(
        segment_catalog(spark, root, tl.SCORING_BATCHES))))
    return tl.cap_observation(t, period).select("batch", "patient_id", "segment", "sig_len", "offset")


def require_min_samples(spark: SparkSession, root: str, min_samples: int = tl.MIN_SAMPLES) -> DataFrame:
    """Patients whose (capped) series is longer than ``min_samples``."""
    return tl.require_min_samples(tl.series_lengths(segment_timeline(spark, root)), min_samples)


def observed_hours(spark: SparkSession, root: str) -> DataFrame:
    """Timeline length and completed scoring hours per patient."""
    return tl.observed_hours(tl.series_lengths(segment_timeline(spark, root)))


def cohort_balance(spark: SparkSession, root: str) -> DataFrame:
    """Patients, labelled patients, deaths and patients with features per cohort."""
    return co.cohort_balance(split_cohorts(spark, root), read_patients(spark, root),
                             require_min_samples(spark, root))


# --- beats ------------------------------------------------------------------------------------

def detect_beats(spark: SparkSession, root: str) -> DataFrame:
    """Beats in channel 0 of every usable segment."""
    segments = tl.usable_segments(segment_catalog(spark, root))
    return detect(decode_inputs(spark, root, segments))
