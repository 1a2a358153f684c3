"""Reports on the recordings themselves: what master headers declare and the archive lacks, and how
long patients were recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuwave.functions.expressions import key_batch, key_directory, key_file_name, key_patient
from icuwave.operators import cohorts as co
from icuwave.operators import segments as sg
from icuwave.operators import timeline as tl
from icuwave.operators.ranks import with_total_below
from icuwave.operators.stats import PERIOD
from icuwave.plans.archive import segment_catalog
from icuwave.session import cut_lineage
from icuwave.sources.archive import read_outcomes, read_record_files

RECORD_COMPLETENESS_SQL = r"""
WITH lines AS (
    SELECT path, regexp_extract(path, '^(.*)/', 1) AS dir, left(right(path, 11), 7) AS record,
           unnest(string_split(decode(content), chr(10))[2:]) AS raw
    FROM record_files WHERE regexp_matches(path, '(^|/)[0-9]{7}\.hea$')
), declared AS (
    SELECT path, dir, record, string_split_regex(rtrim(raw, chr(13)), '[ \t]+') AS f FROM lines
), parts AS (
    SELECT path, f[1] AS name, CAST(f[2] AS BIGINT) AS len, f[1] = '~' AS gap,
           f[1] <> '~' AND NOT (dir || '/' || f[1] || '.hea' IN (SELECT path FROM record_files)
                                AND dir || '/' || f[1] || '.dat' IN (SELECT path FROM record_files)) AS lost
    FROM declared
    WHERE len(f) = 2 AND regexp_full_match(f[2], '[0-9]+')
      AND (f[1] = '~' OR regexp_full_match(f[1], record || '_[0-9]{4}'))
)
SELECT CAST(regexp_extract(m.path, '/p0([0-9])/', 1) AS INT) AS batch,
       CAST(regexp_extract(m.path, '/p([0-9]{6})/', 1) AS INT) AS patient_id,
       left(right(m.path, 11), 7) AS record,
       count(*) FILTER (NOT gap) AS n_segments,
       CAST(coalesce(sum(len) FILTER (NOT gap), 0) AS BIGINT) AS n_samples,
       CAST(coalesce(sum(len) FILTER (gap), 0) AS BIGINT) AS gap_samples,
       coalesce(list(name ORDER BY name) FILTER (lost), []) AS missing,
       CAST(coalesce(sum(len) FILTER (lost), 0) AS BIGINT) AS missing_samples
FROM record_files m LEFT JOIN parts USING (path)
WHERE regexp_matches(m.path, '(^|/)[0-9]{7}\.hea$')
GROUP BY m.path
"""


def record_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Declared against stored segments per record: ``batch, patient_id, record, n_segments,
    n_samples, gap_samples, missing, missing_samples``.

    A master header declares one segment or gap per line.  A segment is missing if its header or
    its data file is not in the master header's folder.
    """
    path, name = F.col("path"), key_file_name(F.col("path"))
    masters = read_record_files(spark, root, ("path", "content")).where(name.rlike(r"^[0-9]{7}\.hea$"))
    lines = F.split(F.decode("content", "ISO-8859-1"), "\r?\n")
    parts = (masters.select("path", key_directory(path).alias("dir"), F.substring(name, 1, 7).alias("record"),
                            F.explode_outer(F.slice(lines, F.lit(2), F.greatest(F.size(lines), F.lit(0))))
                            .alias("line"))
             .withColumn("segment", F.regexp_extract("line", r"^([0-9]{7}_[0-9]{4})[ \t]+[0-9]+$", 1))
             .withColumn("segment", F.when(F.col("segment").startswith(F.col("record")), F.col("segment")))
             .withColumn("length", F.regexp_extract("line", r"[ \t]([0-9]+)$", 1).try_cast("long"))
             .withColumn("gap", F.when(F.col("line").rlike(r"^~[ \t]+[0-9]+$"), F.col("length"))))
    stored = (sg.pair_segments(read_record_files(spark, root, ("path", "length")))
              .select(key_directory(F.col("hea_path")).alias("dir"), "segment", F.lit(True).alias("found")))
    joined = parts.join(stored, ["dir", "segment"], "left")
    declared = F.col("segment").isNotNull()
    lost = declared & F.col("found").isNull()

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return (joined.groupBy("path", "record").agg(
        F.count_if(declared).alias("n_segments"),
        total(F.when(declared, F.col("length"))).alias("n_samples"),
        total(F.col("gap")).alias("gap_samples"),
        F.array_sort(F.collect_list(F.when(lost, F.col("segment")))).alias("missing"),
        total(F.when(lost, F.col("length"))).alias("missing_samples"))
        .select(key_batch(path).alias("batch"), key_patient(path).alias("patient_id"), "record",
                "n_segments", "n_samples", "gap_samples", "missing", "missing_samples"))


def stay_length_by_outcome(spark: SparkSession, root: str, period: int = PERIOD) -> DataFrame:
    """Recorded hours per patient, by outcome: ``label, n_patients, min_hours, q1_hours,
    median_hours, q3_hours, max_hours, mean_hours, reaching``.

    An hour has ``period`` samples.  Quartiles are observed values.  Item h of ``reaching`` counts
    the patients with more than h hours.  Patients without a known outcome form the NULL group.
    """
    lengths = tl.series_lengths(tl.usable_segments(segment_catalog(spark, root)))
    labels = co.outcome_labels(read_outcomes(spark, root))
    # NULL labels do not join, so they travel as -1.
    counts = cut_lineage(lengths.join(labels, "patient_id", "left")
                         .groupBy(F.coalesce("label", F.lit(-1)).alias("label"), "total_samples")
                         .agg(F.count(F.lit(1)).alias("n")))
    full = F.floor((F.col("total_samples") - 1) / F.lit(period))
    reaching = (counts.groupBy("label", full.alias("full")).agg(F.sum("n").alias("n")).where("full > 0")
                .select("label", "n", F.explode(F.sequence(F.lit(1).cast("long"), "full")).alias("hour"))
                .groupBy("label", "hour").agg(F.sum("n").alias("n"))
                .groupBy("label").agg(F.array_sort(F.collect_list(F.struct("hour", "n"))).alias("reaching")))
    sizes = counts.groupBy("label").agg(F.sum("n").alias("n_patients"))
    ranked = (with_total_below(counts, ["label"], "total_samples", full, "n", "below").join(sizes, "label")
              .withColumn("upto", F.col("below") + F.col("n")))

    def hours(samples):
        return samples / F.lit(float(period))

    def quartile(q):
        return hours(F.min(F.when(4 * F.col("upto") >= q * F.col("n_patients"), F.col("total_samples"))))

    total = F.col("total_samples")
    return (ranked.groupBy("label", "n_patients").agg(
        hours(F.min(total)).alias("min_hours"), quartile(1).alias("q1_hours"),
        quartile(2).alias("median_hours"), quartile(3).alias("q3_hours"),
        hours(F.max(total)).alias("max_hours"),
        hours(F.sum(total * F.col("n")) / F.first("n_patients")).alias("mean_hours"))
        .join(reaching, "label", "left")
        .withColumn("label", F.when(F.col("label") >= 0, F.col("label")))
        .withColumn("reaching", F.coalesce("reaching.n", F.array().cast("array<bigint>"))))
