"""Exactly-once micro-batch outputs for ``foreachBatch`` sinks.

Every micro-batch writes its rows into its own folder ``epoch=<batch id>`` with overwrite, so a
micro-batch replayed after a restart replaces its earlier, possibly partial, output instead of
adding to it.  Readers see either all epochs (an append log) or, per key, the row of the latest
epoch (an upserted table).  Nothing is rewritten: each micro-batch costs only its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuwave.session import read_if_written

EPOCH = "epoch"


class EpochTable:
    """A parquet table made of one folder per micro-batch."""

    def __init__(self, path: str, schema: T.StructType, partition_by: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def write(self, df: DataFrame, epoch: int) -> None:
        """Replaces the rows of micro-batch ``epoch``."""
        w = df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(f"{self.path}/{EPOCH}={int(epoch)}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows, with their ``epoch``; with ``before`` only epochs lower than it."""
        schema = T.StructType(self.schema.fields + [T.StructField(EPOCH, T.LongType())])
        df = read_if_written(spark, f"{self.path}/{EPOCH}=*", schema, basePath=self.path)
        return df if before is None else df.where(F.col(EPOCH) < before)

    def latest(self, spark: SparkSession, keys: Sequence[str], before: int | None = None) -> DataFrame:
        """Per key, the row written by the latest epoch (an upsert view of the log), with ``before``
        the latest one lower than it."""
        df = self.read(spark, before)
        w = Window.partitionBy(*keys).orderBy(F.col(EPOCH).desc())
        return (df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
                .drop("_rank", EPOCH))


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True):
    """Runs ``handler`` on every micro-batch of ``stream`` with progress kept in ``checkpoint``.

    With ``available_now`` the query processes what is available and stops; started again with
    the same checkpoint it continues where it stopped.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
