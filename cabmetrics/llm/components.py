"""Connected components of a graph that is too large for one machine.

In each round every node joins its neighbour of the least priority, with new random priorities each round,
and the graph is drawn again between the nodes joined. Hubs are no trouble, since a node's best
neighbour is an aggregate that is combined before the shuffle. Rounds are written to the
shared folder, so a lost executor costs no more than a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.sources.fs import scratch_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the least node reachable, for every node in ``links``.

    ``links`` has two columns of longs; direction, repeats and self-links do not matter, and
    links with a null end are ignored. They are read several times, so links that are costly to
    compute should be stored first.
    """
    spark = links.sparkSession
    a, b = links.columns
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    joined: list[DataFrame] = []
    while True:
        order = F.xxhash64("b", F.lit(len(joined)))
        both = edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b"))
        path = scratch_dir(spark, "components")
        both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct(order.alias("order"), F.col("b").alias("into")))["into"].alias("into")
        ).write.parquet(path)
        step = spark.read.parquet(path)
        joined.append(step)
        ends = edges.join(step.toDF("a", "a2"), "a").join(step.toDF("b", "b2"), "b")
        path = scratch_dir(spark, "links")
        ends.where("a2 <> b2").select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        if edges.isEmpty():
            break
    final = joined[0].select("node", "into")
    for step in joined[1:]:
        # Nodes without links left in a round stay what they are.
        step = step.toDF("into", "next")
        final = final.join(step, "into", "left").select("node", F.coalesce("next", "into").alias("into"))
    least = final.groupBy("into").agg(F.min("node").alias("component_id"))
    return final.join(least, "into").select("node", "component_id")
