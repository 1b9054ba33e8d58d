"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoanchor.session import materialize


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least reachable node of each of ``n`` nodes, for links between ``a[i]`` and ``b[i]``."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (shorter := root[root]).tobytes() != root.tobytes():
            root = shorter


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b), where root is the least node reachable.

    Alternates two steps: every node hands its larger neighbours its least
    neighbour, then its smaller ones.  Only minima are gathered, so a node with
    very many links costs one row a link.  Each round is written to the shared work folder.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "links")
    while True:
        roles = links.select(F.col("a").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("root")).union(
            links.select(F.col("b"), F.lit(0), F.lit(1))
        )
        mixed = roles.groupBy("n").agg(F.sum("child").alias("child"), F.max("root").alias("root"))
        if mixed.where("child > 1 or child > 0 and root > 0").isEmpty():
            # Every node hangs on one root, which hangs on none.
            own = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(own)
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        down = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = both.where("b > a").join(least, "a").where("m < a").select("a", F.col("m").alias("b"))
        larger = down.union(up).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        passed = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(passed.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
