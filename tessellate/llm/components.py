"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.session import output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the folder shared by the cluster and read again, so that a lost
    executor costs no more than the reading."""
    path = output_path(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Column that tells apart rows whose other columns may repeat or be null.
ROW_KEY = "_row_key"


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with a number in ``ROW_KEY`` that no other row has, stored so that every
    later reading finds the same numbers."""
    return stored(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-rows")


def _links_to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest node among them and itself:
    ``upward`` the larger neighbours (large star), else the smaller ones and the node
    (small star). The smallest is a partial aggregate and the join splits a hub's rows,
    so no task holds all neighbours of one node."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    sides = down.union(down.select("b", "a")) if upward else down
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = sides.join(least, "a")
    if upward:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that edges connect to a smaller one; the
    component is the smallest node, which has no row itself. ``edges`` has two columns of one sortable type; nulls and loops
    are ignored, as are repeats and directions.

    Alternates the two star steps, which keep components and end in one star for each,
    in a number of passes that grows with the logarithm of the longest path."""
    a, b = edges.columns
    links = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    seen = None
    while True:
        links = stored(_links_to_smallest(_links_to_smallest(links, upward=True), upward=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
