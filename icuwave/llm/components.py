"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuwave.llm.shared import stored


def _towards_minimum(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node among them and the node itself.

    With ``larger`` only neighbours above the node move, else only those below, and the node too.
    """
    pairs = links.union(links.select("low", "high")) if larger else links
    pairs = pairs.toDF("node", "other")
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn(
        "least", F.least("least", "node"))
    moved = pairs.join(least, "node")
    if larger:
        moved = moved.where(F.col("other") > F.col("node")).select("other", "least")
    else:
        moved = moved.select(F.explode(F.array(F.struct("other", "least"), F.struct(
            F.col("node").alias("other"), "least"))).alias("x")).select("x.*")
    return moved.toDF("high", "low").where(F.col("high") > F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node that has a link.

    ``links`` has two columns of 64-bit ids; direction, repetition and self-links do not matter.
    Links are pulled towards smaller nodes in turns, above and below each node, until every
    component is a star. That takes a number of steps logarithmic in the component's size. Each step
    is written to the shared folder, and no step gathers a component in one task.
    """
    links = links.toDF("a", "b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = stored(links.where("high > low").distinct(), "links")
    mark = None
    while True:
        links = stored(_towards_minimum(_towards_minimum(links, True), False), "links")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(links.select("low", "low").distinct())
