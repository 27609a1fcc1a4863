"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickvane.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``); a component is named
    by its smallest node.

    Each pass hangs every node below its smallest neighbour, follows these parents to their roots,
    and replaces the links by those between different roots, which shrink quickly. Everything stays
    in tables: no node's neighbours are ever gathered, only their minimum. An empty table, null
    nodes and links from a node to itself give no rows of their own.
    """
    links = links.select("a", "b").where("a <> b")
    links = stored(links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "links")
    found = None
    while not links.isEmpty():
        parents = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        parents = _follow(stored(parents, "parents"))
        if found is None:
            ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            found = _renamed(ends.withColumn("component", F.col("node")), "component", parents)
        else:
            found = _renamed(found, "component", parents)
        found = stored(found, "components")
        left = _renamed(_renamed(links, "a", parents), "b", parents).where("a <> b")
        links = stored(left.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "links")
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found


def _renamed(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``column`` replaced by the root of its node, if it has one."""
    roots = parents.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    return (df.join(roots, df[column] == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_root", column)).select(*df.columns))


def _follow(parents: DataFrame) -> DataFrame:
    """Each node's parent replaced by the end of its chain of parents, doubling the reach."""
    while True:
        up = parents.select(F.col("node").alias("root"), F.col("root").alias("_up"))
        if parents.join(up, "root", "left_semi").isEmpty():
            return parents
        parents = stored(parents.join(up, "root", "left")
                         .select("node", F.coalesce("_up", "root").alias("root")), "parents")
