"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelwatch.session import run_dir
from panelwatch.sources.paths import remove


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _to_least_parent(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots themselves, where root
    is the least node of its component.

    ``links`` has two columns of one ordered type; direction, repeats and
    self-links do not matter, and links with a NULL end are ignored.  Nodes
    are re-hung under smaller neighbours, alternating over larger and smaller
    ones, until nothing moves: the number of passes grows with the logarithm
    of the longest chain.  Every pass is a table in the shared folder, so a
    lost executor repeats one pass at most.
    """
    spark = links.sparkSession
    x, y = (F.col(c) for c in links.columns[:2])
    links = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")) \
        .where(x.isNotNull() & y.isNotNull() & (x != y)).distinct()
    base, before, path, n = run_dir(spark, "components"), None, None, 0
    while True:
        step = f"{base}/{n}"
        links.write.parquet(step)
        if path:
            remove(spark, path)
        path, links = step, spark.read.schema(links.schema).parquet(step)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, n = state, n + 1
        links = _to_least_parent(_to_least_neighbour(links))
