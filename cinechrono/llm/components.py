"""Connected components of very large graphs with DataFrame joins alone.

Every node points to a smaller node or to itself.  A round halves all paths and
hooks each root to the least root next to its tree, so rounds grow with the
logarithm of a component's diameter.  Minima combine before their shuffle and
joins are on node ids, so neither a node with very many links nor a component
with a third of all nodes is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinechrono.session import RunStore


def components(store: RunStore, links: DataFrame, name: str = "components") -> DataFrame:
    """(node, root): the least node that each node of ``links`` (a, b) can reach.

    Loops and repeated links are allowed; nodes without links do not appear."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = store.write(both.where("a is not null and b is not null").distinct(), f"{name}_edges")
    least = edges.groupBy("a").agg(F.min("b").alias("b"))
    parents = store.write(least.select(F.col("a").alias("node"), F.least("a", "b").alias("root")), f"{name}_0")
    step = 0
    while True:
        step += 1
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        short = store.write(
            parents.join(above, "root").select("node", F.col("above").alias("root")), f"{name}_short_{step}"
        )
        at = short.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        of = short.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        crossing = edges.join(at, "a").join(of, "b").where("root_b < root_a")
        hooks = crossing.groupBy(F.col("root_a").alias("root")).agg(F.min("root_b").alias("hook"))
        hooks = store.write(hooks, f"{name}_hooks_{step}")
        if hooks.isEmpty():
            # Linked nodes agree on a root no larger than any of them: the least.
            return short
        moved = short.join(hooks, "root", "left").select("node", F.coalesce("hook", "root").alias("root"))
        parents = store.write(moved, f"{name}_{step}")
