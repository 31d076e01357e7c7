"""A tamper-proof manifest of a table: one hash tree per source under one root.

Every row becomes a leaf, leaves stand in the order of their ids, and runs of
``FAN`` nodes become one node until one is left: the source's subroot.  Subroots
form a last tree in the same way.  A row's proof is the list of its node's
neighbours on the way up; whoever has it can check one row against the root
without the rest of the table.

Trees are cut into superblocks of ``FAN ** height`` leaves.  A first pass reduces
each superblock to its top node, the few top nodes are treated like leaves in
turn, and what lies above a superblock comes back to it as one row.  Leaves and
that row meet in one cogrouped task, which builds the block's nodes, joins the
proofs and folds them.  No task holds more than a superblock, so a source with a
third of all rows is split like any other.

Defined cases: null values are hashed as such; a null source is a source of its
own and comes first; rows that repeat an id each have a leaf, ordered by their
hash; an empty table has no rows; no other column is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinechrono.llm.corpus import read_corpus
from cinechrono.session import RunStore

FAN, HEIGHT = 16, 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: One step up: the hex digests left and right of a node among its parent's children.
STEPS = "array<struct<left: string, right: string>>"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of all values, each with its length, so that no two rows run together alike."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def placed(store: RunStore, nodes: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree``, from 0, and the tree's ``size``.

    Rows are sorted in ranges of (tree, order); counts per range and tree give
    each range its offset, so a large tree is never sorted or joined in one task."""
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = nodes.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    ranged = ranged.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33))
    ranged = store.write(ranged, name)
    runs = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        F.col("tree").alias("of"), F.col("part").alias("in"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    met = ranged.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return met.withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "of", "in", "shift")


def levels(nodes: list[str], least: int = 0) -> list[list[str]]:
    """The nodes of a tree or superblock, level by level up to its top; at least
    ``least`` steps up, as a lone last node still rises beside full blocks."""
    found = [nodes]
    while len(found[-1]) > 1 or len(found) <= least:
        last = found[-1]
        found.append([_hash("".join(last[i : i + FAN])) for i in range(0, len(last), FAN)])
    return found


def steps_up(found: list[list[str]], at: int) -> Iterator[tuple[str, str]]:
    """What stands left and right of node ``at`` on each level below the top."""
    for level in found[:-1]:
        run = at - at % FAN
        yield "".join(level[run:at]), "".join(level[at + 1 : run + FAN])
        at //= FAN


def fold(node: str, steps: Sequence[tuple[str, str]]) -> str:
    """The root that a node and its neighbours on the way up lead to."""
    for left, right in steps:
        node = _hash(left + node + right)
    return node


def _block(height: int) -> Column:
    return F.floor(F.col("place") / FAN**height).alias("block")


def _nodes(rows: pd.DataFrame, height: int) -> list[list[str]]:
    return levels(rows["node"].tolist(), height if rows["size"].iloc[0] > FAN**height else 0)


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of each superblock, as a node of a smaller tree."""

    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        node, blocks = _nodes(rows.sort_values("place"), height)[-1][0], -(-int(rows["size"].iloc[0]) // FAN**height)
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "node": [node], "size": [blocks]})

    rows = nodes.select("tree", "place", "node", "size")
    return rows.groupBy("tree", _block(height)).applyInPandas(top, "tree string, place bigint, node string, size bigint")


def _finished(nodes: DataFrame, ways: DataFrame, height: int, finish: Callable[..., dict], schema: str) -> DataFrame:
    """Cogroup each superblock with its way up; ``finish`` gets the block's rows in
    order, that way, and each row's steps to the top of the tree of trees."""

    def run(key: tuple, rows: pd.DataFrame, way: pd.DataFrame) -> pd.DataFrame:
        rows, way = rows.sort_values("place"), way.iloc[0]
        found, rest = _nodes(rows, height), [(s["left"], s["right"]) for s in way["steps"]]
        return pd.DataFrame(finish(rows, way, [[*steps_up(found, i), *rest] for i in range(len(rows))]))

    return nodes.groupBy("tree", _block(height)).cogroup(ways.groupBy("tree", "block")).applyInPandas(run, schema)


def _rows(steps: list[list[tuple[str, str]]]) -> list[list[dict[str, str]]]:
    return [[{"left": left, "right": right} for left, right in way] for way in steps]


def ways_up(store: RunStore, nodes: DataFrame, name: str, height: int = HEIGHT) -> DataFrame:
    """(tree, block, top, steps): for each superblock of ``nodes`` the tree's top
    node and the steps that lead there from the block's own top node."""
    tops = store.write(_tops(nodes, height), f"{name}_tops")
    alone = tops.where("size = 1").select(
        "tree", F.col("place").alias("block"), F.col("node").alias("top"), F.array().cast(STEPS).alias("steps")
    )
    many = tops.where("size > 1")
    if many.isEmpty():
        return alone

    def finish(rows: pd.DataFrame, way: pd.Series, steps: list) -> dict:
        return {"tree": rows["tree"], "block": rows["place"], "top": way["top"], "steps": _rows(steps)}

    above = ways_up(store, many, f"{name}_up", height)
    return alone.union(_finished(many, above, height, finish, f"tree string, block bigint, top string, steps {STEPS}"))


def _ways_to_root(store: RunStore, leaves: DataFrame, height: int) -> DataFrame:
    """(tree, block, subroot, root, steps): from each source's superblocks up to the root."""
    sources = store.write(ways_up(store, leaves, "source", height), "source_ways")
    subroots = sources.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("node"))
    subroots = store.write(placed(store, subroots, ["source"], "subroots"), "placed_subroots")

    def finish(rows: pd.DataFrame, way: pd.Series, steps: list) -> dict:
        return {"source": rows["source"], "root": way["top"], "last": _rows(steps)}

    above = ways_up(store, subroots, "root", height)
    last = _finished(subroots, above, height, finish, f"source string, root string, last {STEPS}")
    met = sources.join(last, F.col("tree").eqNullSafe(F.col("source")))
    return met.select("tree", "block", F.col("top").alias("subroot"), "root", F.concat("steps", "last").alias("steps"))


def manifest(
    docs: DataFrame,
    current: Column,
    fields: Sequence[str] = FIELDS,
    id_col: str = "doc_id",
    source_col: str = "source",
    height: int = HEIGHT,
) -> DataFrame:
    """For each row its id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (a digest of
    the neighbours on its way up), and ``folded_root``, the root that ``current`` leads to.

    ``current`` is the leaf hash of the row as it is found today, null where it has
    not changed; the manifest vouches for the row if ``folded_root`` is the root."""
    store = RunStore(docs.sparkSession)
    # Ids travel as text, since pandas has no whole numbers beside nulls.
    leaves = docs.select(
        F.col(source_col).cast("string").alias("tree"),
        F.col(id_col).alias("id"),
        leaf_hash([F.col(c) for c in fields]).alias("node"),
        current.alias("current"),
    )
    leaves = placed(store, leaves, ["id", "node"], "leaves").withColumn("id", F.col("id").cast("string"))
    leaves = store.write(leaves, "placed_leaves")

    def finish(rows: pd.DataFrame, way: pd.Series, steps: list) -> dict:
        return {
            "id": rows["id"],
            "leaf": rows["node"],
            "subroot": way["subroot"],
            "root": way["root"],
            "proof_sha256": [_hash("".join(left + right for left, right in s)) for s in steps],
            "folded_root": [fold(now or old, s) for now, old, s in zip(rows["current"], rows["node"], steps)],
        }

    schema = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proven = _finished(leaves, _ways_to_root(store, leaves, height), height, finish, schema)
    return proven.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)


def tamper_check(docs: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Manifest of ``docs``, tried on a copy in which every fifth row by checksum has
    its capital letters A-Z lower-cased: only rows that this changes are not verified."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    altered = leaf_hash([lowered if c == "text" else F.col(c) for c in FIELDS])
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = manifest(docs, F.when(chosen, altered), height=height)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest and tamper check of ``documents``."""
    return tamper_check(read_corpus(spark, folder))
