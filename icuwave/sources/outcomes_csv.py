"""Patient outcomes from the hospital's CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_outcomes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the export with what is wrong with it: ``row_id, patient_id, label, reason,
    record``.

    Columns are found by the names in the header line, in any order and case.  ``reason`` is the first
    that applies: 'fields' (more or fewer fields than the header has), 'subject_id' (no whole number)
    or 'expire_flag' (not 0, 1 or empty), else NULL.  Rows with a reason have no ``patient_id`` and
    ``label``; ``record`` is the line as it stands.  Files of one export share their header.
    """
    lines = spark.read.text(path).where("value != ''")
    first = lines.first()
    header = first[0] if first else "row_id,subject_id,expire_flag"
    names = header.split(",")
    schema = T.StructType([T.StructField(n.strip(' "').lower(), T.StringType()) for n in names]
                          + [T.StructField("malformed", T.StringType())])
    fields = F.from_csv("value", F.lit(schema.toDDL()), {"columnNameOfCorruptRecord": "malformed", "escape": '"'})
    found = lines.where(F.col("value") != header).select(F.col("value").alias("record"), fields.alias("f"))
    patient, flag = F.col("f.subject_id").try_cast("bigint"), F.col("f.expire_flag")
    reason = (F.when(F.col("f.malformed").isNotNull(), "fields").when(patient.isNull(), "subject_id")
              .when(flag.isNotNull() & ~flag.isin("0", "1"), "expire_flag"))
    return (found.withColumn("reason", reason)
            .select(F.col("f.row_id").try_cast("bigint").alias("row_id"),
                    F.when(F.col("reason").isNull(), patient).alias("patient_id"),
                    F.when(F.col("reason").isNull(), flag.try_cast("int")).alias("label"), "reason", "record"))


def import_outcomes(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Reads the export at ``path`` and writes its malformed records, with their reasons, to the table
    ``quarantine``.  Returns all records: ``row_id, patient_id, label, reason``."""
    found = read_outcomes_csv(spark, path)
    found.where("reason is not null").select("row_id", "reason", "record").write.mode("overwrite").parquet(quarantine)
    return found.drop("record")
