"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import run_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the cluster's shared folder and read back.

    Later steps then start from the files, also after the loss of an executor.
    """
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked to, for every end of a link ``(a, b)``.

    Each round links every vertex's larger neighbours to its smallest one, then
    its smaller neighbours likewise, until all links lead to a smallest id. The
    number of links never grows, and rounds grow with the logarithm of the longest path.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        now = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum")).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(links.select("v", "v").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour larger than a vertex is linked to the vertex's smallest neighbour, or to itself if smaller."""
    both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _star(both).where("other > vertex").select(F.col("other").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A vertex and its smaller neighbours are linked to the smallest of them."""
    near = _star(links)
    return near.select(F.explode(F.array("vertex", "other")).alias("u"), F.col("least").alias("v")).where("u != v").distinct()


def _star(links: DataFrame) -> DataFrame:
    """Each link with the smallest of its first vertex and that vertex's neighbours.

    The smallest is found by an aggregate and joined back, so that a vertex with
    very many neighbours doesn't have to be gathered in one task.
    """
    least = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    return links.join(least, "u").select(F.col("u").alias("vertex"), F.col("v").alias("other"), "least")
