"""Connected components of a graph that only Spark ever holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.session import stored


def settled(pairs: DataFrame) -> bool:
    """Whether every node of ``pairs`` (``node``, ``near``) has one link, to a root that has none of its own."""
    ends = F.explode(F.array(F.struct(F.col("node").alias("end"), F.lit(1).alias("up")), F.struct(F.col("near").alias("end"), F.lit(0).alias("up"))))
    ends = pairs.select(ends.alias("link")).groupBy("link.end").agg(F.max("link.up").alias("up"), F.count("*").alias("links"))
    return ends.where("up = 1 and links > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``); ``root`` is the smallest node reachable.

    Alternates two steps until every node points at a root: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too. Chains halve
    each time, links never outnumber those given, and only minima are grouped, so a
    node with very many links is no burden. Every round is written to the shared folder.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).where("node <> near")
    pairs = stored(pairs.distinct(), "links")
    while not settled(pairs):
        both = pairs.union(pairs.select("near", "node"))
        least = both.groupBy(F.col("node").alias("hub")).agg(F.min("near").alias("least"))
        least = least.select("hub", F.least("hub", "least").alias("least"))
        pairs = both.join(least, both["node"] == least["hub"]).where("near > node").select("near", "least")
        pairs = pairs.toDF("node", "near").distinct()
        least = pairs.groupBy(F.col("node").alias("hub")).agg(F.min("near").alias("least"))
        joined = pairs.join(least, pairs["node"] == least["hub"])
        ends = F.explode(F.array(F.struct("near", "least"), F.struct(F.col("node").alias("near"), "least")))
        pairs = joined.select(ends.alias("pair")).select("pair.*").toDF("node", "near").where("node <> near")
        pairs = stored(pairs.distinct(), "links")
    return pairs.select("node", F.col("near").alias("root")).union(pairs.select("near", "near").distinct())
