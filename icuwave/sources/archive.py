"""The waveform archive and the outcome table as DataFrames.

The archive is a table of stored objects ``(path, modified, length, content)``, keyed by paths
``1.0/p0<batch>/p<patient>/<file>``.  Readers use explicit schemas and select only the columns a
job needs, so listing jobs never read the ``content`` column, and batch choices become
``StringStartsWith`` filters that reach the parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icuwave import schemas
from icuwave.functions.expressions import is_segment_file, key_batch, key_patient
from icuwave.operators.segments import segment_pairs_and_orphans
from icuwave.session import table_path

ALL_BATCHES = tuple(range(8))


def batch_prefix_filter(batches: Iterable[int]):
    """Predicate keeping keys under the given batch prefixes (pushed down to the scan)."""
    preds = [F.col("path").startswith(f"1.0/p0{int(b)}/") for b in sorted(set(batches))]
    if not preds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, preds)


def read_record_files(spark: SparkSession, root: str, columns: Iterable[str] = ("path", "length"),
                      batches: Iterable[int] | None = None) -> DataFrame:
    """The archive table with an explicit schema, restricted to ``columns`` (and ``batches``)."""
    df = spark.read.schema(schemas.RECORD_FILES).parquet(table_path(root, "record_files"))
    if batches is not None:
        df = df.where(batch_prefix_filter(batches))
    return df.select(*columns)


def scan_record_files(spark: SparkSession, root: str,
                      batches: Iterable[int] = ALL_BATCHES) -> DataFrame:
    """Objects of the chosen batches: ``path, batch, patient_id, length, content``.

    Unlisted batches are pruned by the path-prefix filter before any content is read; empty files
    are kept.
    """
    df = read_record_files(spark, root, ("path", "length", "content"), batches)
    return df.select("path", key_batch(F.col("path")).alias("batch"),
                     key_patient(F.col("path")).alias("patient_id"), "length", "content")


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The patient outcome table with an explicit schema."""
    return spark.read.schema(schemas.PATIENTS).parquet(table_path(root, "patients"))


def read_report_table(spark: SparkSession, root: str) -> DataFrame:
    """The published hourly risk reports with an explicit schema."""
    return spark.read.schema(schemas.REPORT).parquet(table_path(root, "patient_records"))


@dataclass(frozen=True)
class ArchiveTable:
    """Segment files of an archive that is kept as one table of stored objects, under ``root``.

    With ``before`` only files uploaded earlier count; with ``patients`` (a table with
    ``patient_id``) only theirs.  Other archives offer the same two methods.
    """

    spark: SparkSession
    root: str
    before: datetime | None = None
    patients: DataFrame | None = None

    def _chosen(self, files: DataFrame) -> DataFrame:
        files = files.where(is_segment_file(F.col("path")))
        if self.before is not None:
            files = files.where(F.col("modified") < F.lit(self.before).cast("timestamp_ntz"))
        if self.patients is not None:
            own = self.patients.select(F.col("patient_id").alias("owner")).distinct()
            files = files.join(own, key_patient(F.col("path")) == F.col("owner"), "left_semi")
        return files

    def files(self, batches: Iterable[int] | None = None) -> DataFrame:
        """``path, modified, length`` of segment headers and data files."""
        return self._chosen(read_record_files(
            self.spark, self.root, ("path", "modified", "length"), batches))

    def contents(self, kind: str, batches: Iterable[int] | None = None) -> DataFrame:
        """``path, content`` of the segment files whose names end in ``.<kind>``."""
        found = read_record_files(self.spark, self.root, ("path", "modified", "content"), batches)
        return self._chosen(found.where(F.col("path").endswith(f".{kind}"))).select("path", "content")


# Segment files: seven digits of the record, four of the segment.
_SEGMENT_NAME = "???????_????"
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class ArchiveFolder:
    """Segment files of an archive that lies as single files below ``folder``, in any file system
    that Spark reads.

    Only files of the asked-for batches and kind are opened.  Keys are paths below ``folder``, so
    moving the archive changes nothing.
    """

    spark: SparkSession
    folder: str

    def _folders(self, batches: Iterable[int] | None) -> list[str]:
        """Folders of the batches that the archive has; at most ten."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder.rstrip('/')}/1.0/p0[0-9]")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        names = [f.getPath().toString() for f in found]
        return names if batches is None else [n for n in names if int(n[-1]) in set(batches)]

    def _key(self, path: Column) -> Column:
        # No folder above the batches' can follow them, so the last match is the key.
        return F.regexp_extract(path, r"^.*/(1\.0/p0[0-9]/.*)$", 1)

    def _found(self, kind: str, batches: Iterable[int] | None) -> DataFrame:
        folders = self._folders(batches)
        if not folders:
            return self.spark.createDataFrame([], BINARY_FILE)
        return (self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
                .option("pathGlobFilter", f"{_SEGMENT_NAME}.{kind}").load(folders))

    def _keyed(self, found: DataFrame) -> DataFrame:
        return found.withColumn("path", self._key(F.col("path"))).where(is_segment_file(F.col("path")))

    def files(self, batches: Iterable[int] | None = None) -> DataFrame:
        """``path, modified, length`` of segment headers and data files, which are not opened.

        Spark's file readers skip empty files, but their listing has them.  Files found only there are
        empty, and their upload time is unknown.
        """
        found = self._found("{hea,dat}", batches)
        filled = self._keyed(found).select(
            "path", F.col("modificationTime").cast("timestamp_ntz").alias("modified"), "length")
        listed = self._keyed(self.spark.createDataFrame([(name,) for name in found.inputFiles()], "path string"))
        return (listed.join(filled, "path", "left")
                .select("path", "modified", F.coalesce("length", F.lit(0)).alias("length")))

    def contents(self, kind: str, batches: Iterable[int] | None = None) -> DataFrame:
        """``path, content`` of the segment files whose names end in ``.<kind>``; no others are opened."""
        return self._keyed(self._found(kind, batches)).select("path", "content")


PACKED = ("patient_id int, segment string, header binary, data binary, header_modified timestamp_ntz, "
          "data_modified timestamp_ntz, header_length bigint, data_length bigint, batch int, part int")


@dataclass(frozen=True)
class PackedArchive:
    """An archive that :func:`pack_archive` wrote to ``folder``: one row per segment with its header
    beside its data, so that jobs on single segments move no bytes between tasks."""

    spark: SparkSession
    folder: str

    def segments(self, batches: Iterable[int] | None = None) -> DataFrame:
        """The packed rows, with the columns of ``PACKED``."""
        rows = self.spark.read.schema(PACKED).parquet(self.folder)
        return rows if batches is None else rows.where(F.col("batch").isin(*batches))

    def _path(self, kind: str) -> Column:
        return F.format_string(f"1.0/p0%d/p%06d/%s.{kind}", "batch", "patient_id", "segment")

    def files(self, batches: Iterable[int] | None = None) -> DataFrame:
        """``path, modified, length`` of segment headers and data files."""
        both = F.array(*[F.struct(self._path(kind).alias("path"), F.col(f"{name}_modified").alias("modified"),
                                  F.col(f"{name}_length").alias("length"))
                         for kind, name in (("hea", "header"), ("dat", "data"))])
        return self.segments(batches).select(F.inline(both)).where("length is not null")

    def contents(self, kind: str, batches: Iterable[int] | None = None) -> DataFrame:
        """``path, content`` of the segment files whose names end in ``.<kind>``."""
        content = {"hea": "header", "dat": "data"}[kind]
        return (self.segments(batches).where(F.col(content).isNotNull())
                .select(self._path(kind).alias("path"), F.col(content).alias("content")))


def pack_archive(archive: ArchiveTable | ArchiveFolder, folder: str, file_size: int = 128 << 20) -> None:
    """Writes the segment files of ``archive`` to ``folder`` as few large files, one folder per batch.

    A segment with a header or a data file is one row; a missing file is null, an empty one is empty.
    A batch is cut where its running size passes a multiple of ``file_size``, so no file holds more
    than that and one segment.  Packing again replaces what ``folder`` held.
    """
    found = segment_pairs_and_orphans(archive.files()).withColumn("bytes", F.coalesce(
        "hea_length", F.lit(0)) + F.coalesce("dat_length", F.lit(0)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    within = before.partitionBy("batch", "patient_id").orderBy("segment")
    sizes = (found.groupBy("batch", "patient_id").agg(F.sum("bytes").alias("total"))
             .select("batch", "patient_id", F.coalesce(F.sum("total").over(
                 before.partitionBy("batch").orderBy("patient_id")), F.lit(0)).alias("earlier")))
    placed = (found.withColumn("inside", F.coalesce(F.sum("bytes").over(within), F.lit(0)))
              .join(sizes, ["batch", "patient_id"])
              .withColumn("part", F.floor((F.col("earlier") + F.col("inside")) / file_size).cast("int")))
    for kind, name in (("hea", "header"), ("dat", "data")):
        contents = archive.contents(kind).select(F.col("path").alias(f"{kind}_path"), F.col("content").alias(name))
        placed = placed.join(contents, f"{kind}_path", "left").withColumn(
            name, F.when(F.col(f"{kind}_length") == 0, F.lit(b"")).otherwise(F.col(name)))
    (placed.select("patient_id", "segment", "header", "data", F.col("hea_modified").alias("header_modified"),
                   F.col("dat_modified").alias("data_modified"), F.col("hea_length").alias("header_length"),
                   F.col("dat_length").alias("data_length"), "batch", "part")
     .repartition("batch", "part").sortWithinPartitions("batch", "part", "patient_id", "segment")
     .write.mode("overwrite").partitionBy("batch", "part").parquet(folder))
