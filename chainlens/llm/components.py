"""Connected components of a graph given as a table of links, in Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.sources.stages import new_run_dir, write_stage


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back: lost executors then cost no earlier step."""
    path = new_run_dir(df.sparkSession, name)
    write_stage(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The least node that each node of ``links`` (a, b) can reach: node, component.

    Every round hangs all larger neighbours of a node, then all its smaller
    ones, under the least node seen, until each component is one star; the
    number of rounds grows with the logarithm of the component's size.  A node
    with very many links only ever meets them in aggregates and in joins that
    adaptive execution can split.  NULL nodes and links of a node to itself
    add nothing, so an empty table gives an empty one.
    """
    tree = (
        links.where("a is not null and b is not null and a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct()
    )
    tree, before = written(tree, "links"), None
    while (now := tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())) != before:
        before = now
        both = tree.unionByName(tree.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        large = (
            both.where(F.col("to") > F.col("node"))
            .join(least, "node")
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
            .distinct()
        )
        large = written(large, "links")
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").where(F.col("to") != F.col("least")).select(F.col("to").alias("node"), F.col("least").alias("to"))
        tree = written(small.unionByName(least.withColumnRenamed("least", "to")).distinct(), "links")
    return tree.select("node", F.col("to").alias("component")).unionByName(
        tree.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    )
