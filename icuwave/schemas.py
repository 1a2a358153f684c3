"""Explicit schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

RECORD_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

PATIENTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("dob", T.TimestampNTZType()),
    T.StructField("dod", T.TimestampNTZType()),
    T.StructField("dod_hosp", T.TimestampNTZType()),
    T.StructField("dod_ssn", T.TimestampNTZType()),
    T.StructField("expire_flag", T.IntegerType()),
])

HOUR_COLUMNS = [f"h{k}" for k in range(1, 13)]

REPORT = T.StructType(
    [T.StructField("id", T.IntegerType())]
    + [T.StructField(h, T.DoubleType()) for h in HOUR_COLUMNS]
    + [T.StructField("services", T.StringType())])

BEAT_ANNOTATIONS = T.StructType([
    T.StructField("annotation_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("sample", T.LongType()),
])

RATE_TRENDS = T.StructType([
    T.StructField("stay_id", T.LongType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("expire_flag", T.IntegerType()),
    T.StructField("rates", T.ArrayType(T.FloatType())),
])

FEATURE_NAMES = ["min", "max", "mean", "median", "mode", "std", "kurtosis"]

# Headerless training feature files: seven statistics, label, patient id (batch is the folder).
TRAIN_FEATURE_FILE = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in FEATURE_NAMES]
    + [T.StructField("label", T.IntegerType()), T.StructField("patient_id", T.LongType())])

# Headerless scoring feature files: as training, plus hour and batch (the patient is the folder).
SCORE_FEATURE_FILE = T.StructType(
    TRAIN_FEATURE_FILE.fields
    + [T.StructField("hour", T.IntegerType()), T.StructField("batch", T.IntegerType())])

CHANNEL = T.StructType([
    T.StructField("fmt", T.IntegerType()),
    T.StructField("gain", T.DoubleType()),
    T.StructField("baseline", T.IntegerType()),
    T.StructField("units", T.StringType()),
    T.StructField("name", T.StringType()),
])
