"""Exactly-once micro-batch logs and a stream run over a made-up landing folder."""

import os
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuwave import schemas
from icuwave.streaming import archive as sa
from icuwave.streaming import rates as sr
from icuwave.streaming.epochs import EpochTable

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])


def test_replayed_epoch_replaces_its_rows(spark, scratch):
    t = EpochTable(os.path.join(scratch, "log"), SCHEMA)
    t.write(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), 0)
    t.write(spark.createDataFrame([(1, "c")], SCHEMA), 1)
    t.write(spark.createDataFrame([(1, "c")], SCHEMA), 1)
    assert t.read(spark).count() == 3
    assert sorted(tuple(r) for r in t.latest(spark, ["k"]).collect()) == [(1, "c"), (2, "b")]


def test_pairing_stream_waits_for_partner(spark, scratch):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    d = "1.0/p01/p000010/"
    rows = [(d + "3000010_0001.dat", t0, 10, b"x" * 10),
            (d + "3000010_0002.dat", t0 + dt.timedelta(minutes=1), 12, b"x" * 12),
            (d + "3000010_0001.hea", t0 + dt.timedelta(days=3), 5, b"h" * 5),
            ("RECORDS", t0, 1, b"r")]
    landing = os.path.join(scratch, "landing")
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schemas.RECORD_FILES).write.parquet(f"{landing}/part-{i:03d}")
    stream = (spark.readStream.schema(schemas.RECORD_FILES).option("maxFilesPerTrigger", 1)
              .parquet(f"{landing}/part-*"))
    out = os.path.join(scratch, "out")
    sa.pair_archive_files(stream, out, os.path.join(scratch, "ckpt"))
    got = [tuple(r) for r in sa.archive_pairs(spark, out).collect()]
    assert got == [(1, 10, "3000010_0001", 5, 10)]


def test_hourly_stream_places_late_samples_and_repeats_no_histogram(spark, scratch, monkeypatch, capsys):
    """Repeated histogram rows would wait in further windows and take many times the memory of the samples."""
    write = EpochTable.write

    def explained(table, df, epoch):
        df.explain()
        write(table, df, epoch)

    monkeypatch.setattr(EpochTable, "write", explained)
    schema = "patient_id long, hr float, t int"
    landing = os.path.join(scratch, "landing")
    for part in (1, 0):  # odd times arrive first
        rows = [(7, 60.0 + t, t) for t in range(part, 70, 2)]
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/part-{part}")
        stream = spark.readStream.schema(schema).parquet(f"{landing}/part-*")
        sr.stream_rate_features(stream, ["t"], spark.createDataFrame([(7, 1)], "patient_id long, label int"),
                                F.col("patient_id") % 10, os.path.join(scratch, "out"),
                                os.path.join(scratch, "ckpt"), kind="hourly", period=5, min_samples=50)
    windows = re.findall(r"Window \[.*", capsys.readouterr().out)
    assert windows and all("row_number" in w for w in windows)
    got = sr.current_features(spark, os.path.join(scratch, "out"), "hourly").orderBy("hour").collect()
    assert [(r.hour, r["min"], r["max"], r.complete) for r in got] == [
        (h, 60.0, 59.0 + 5 * h, True) for h in range(1, 13)]
