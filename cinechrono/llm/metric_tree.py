"""Exact top-k search by inner product in a distributed M-tree.

Inner products are no metric.  With one more component, ``sqrt(M^2 - |x|^2)`` for
a stored vector and 0 for a query, the vector with the largest product is the one
at the least Euclidean distance, so a tree of balls can be searched; M is the
greatest length in the tree.

* Vectors go to the nearest of a bounded number of routing vectors, and each
  route is cut into shards of about ``SHARD`` vectors.
* Each shard is one tree of pages.  An inner page holds routing vectors with
  their covering radii, a leaf page the vectors themselves; all entries know
  their distance to the parent's routing vector.
* A query opens pages best first: by the least distance that any vector below
  may have.  The triangle inequality with the stored parent distances rules
  entries out before any product with them is computed.
* First each query visits its own route, which gives it a score to beat; then
  blocks of queries meet all shards.  In a shard whose balls are too far away
  the search ends at the root.

Scores are whole numbers and exact; bounds carry room for rounding.

Defined cases: vectors that are null or hold a null or non-finite component take
no part, nor do rows without an id; components that only one of two vectors has
add nothing to their score; repeated rows count once, and rows that share a
query's id are not its candidates; ties go to the smaller id; a query without
candidates has no row.  Ids are whole numbers, and scores and squared lengths
must fit a double without rounding (stay below 2**53).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinechrono.llm.centroids import whole_vector
from cinechrono.llm.corpus import read_corpus
from cinechrono.session import RunStore

SCALE = 256
#: Vectors in a shard, entries in a page, most routing vectors on the top level, queries in a block.
SHARD, PAGE, ROUTES, QUERIES = 8192, 512, 256, 4096
#: Room for rounding in squared distances, as a share of the greatest possible one.
ROUNDING = 1e-6
PAGES = (
    "shard bigint, width int, page int, leaf boolean, ids array<bigint>, vectors binary, "
    "apart array<double>, radii array<double>, below array<int>"
)
PAGE_COLUMNS = [column.split()[0] for column in PAGES.split(", ")]
FOUND = "query_id bigint, vec_id bigint, score bigint"


# ------------------------------------------------------------------ one tree


def _matrix(vectors: Sequence[Sequence[int]], width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components: longer ones cut, shorter ones followed by zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector[:width]
    return out


def _lifted(vectors: np.ndarray, greatest: float) -> np.ndarray:
    """Vectors with the component that gives all of them the squared length ``greatest``."""
    rest = np.sqrt(np.maximum(greatest - np.einsum("ij,ij->i", vectors, vectors), 0.0))
    return np.column_stack([vectors, rest])


def _apart(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - centre).sum(axis=1))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre of each point."""
    return np.argmin(np.square(centres).sum(axis=1) - 2.0 * (points @ centres.T), axis=1)


def build_pages(ids: np.ndarray, vectors: np.ndarray) -> Iterator[dict]:
    """The pages of one tree; page 0 is the root and its routing vector the first one.

    A page's entries stand in the order of their distance to its routing vector,
    so those that a bound leaves over in a leaf are neighbours."""
    points = _lifted(vectors, float(np.einsum("ij,ij->i", vectors, vectors).max()))
    draw, made = np.random.default_rng(len(ids)), 1
    open_pages = [(0, np.arange(len(ids)), 0)]
    while open_pages:
        page, rows, routing = open_pages.pop()
        leaf = len(rows) <= PAGE
        if leaf:
            entries, below, radii = rows, [], np.zeros(len(rows))
        else:
            entries = draw.choice(rows, min(PAGE, 2 * len(rows) // PAGE), replace=False)
            near = _nearest(points[rows], points[entries])
            if (near == near[0]).all():
                # Vectors that are all alike are dealt out evenly.
                near = np.arange(len(rows)) % len(entries)
            used = np.unique(near)
            entries, groups = entries[used], [rows[near == g] for g in used]
            radii = np.array([_apart(points[g], points[e]).max() for e, g in zip(entries, groups)])
            below = list(range(made, made + len(groups)))
            open_pages += zip(below, groups, entries)
            made += len(groups)
        apart = _apart(points[entries], points[routing])
        order = np.argsort(apart, kind="stable")
        yield {
            "page": page,
            "leaf": leaf,
            "ids": ids[entries[order]],
            "vectors": vectors[entries[order]],
            "apart": apart[order],
            "radii": radii[order],
            "below": [below[i] for i in order] if below else below,
        }


class Tree:
    """The pages of one tree, read back for searches."""

    def __init__(self, pages: Iterable[dict]):
        self.pages = {page["page"]: page for page in pages}
        leaves = [page["vectors"] for page in self.pages.values() if page["leaf"]]
        self.greatest = max(float(np.einsum("ij,ij->i", v, v).max()) for v in leaves)
        for page in self.pages.values():
            if not page["leaf"]:
                page["points"] = _lifted(page["vectors"], self.greatest)

    def search(self, query_id: int, query: np.ndarray, k: int, least: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the k best vectors for one query among those that
        score ``least`` or more."""
        whole = float(query @ query) + self.greatest
        point = np.append(query, 0.0)
        best_scores, best_ids = np.zeros(0), np.zeros(0, dtype=np.int64)
        # The greatest distance at which a vector may still be among the best.
        reach = np.sqrt(max(whole * (1 + ROUNDING) - 2.0 * least, 0.0))
        ahead = [(0.0, 0, None)]
        while ahead:
            nearest, number, apart = heapq.heappop(ahead)
            if nearest > reach:
                break
            page = self.pages[number]
            # By the triangle inequality, entries much nearer to or farther from the page's routing vector are out of reach.
            first, last = 0, len(page["apart"])
            if page["leaf"]:
                if apart is not None:
                    first, last = page["apart"].searchsorted([apart - reach, np.nextafter(apart + reach, np.inf)])
                scores = page["vectors"][first:last] @ query
                good = np.flatnonzero(scores >= least)
                good = good[page["ids"][first + good] != query_id]
                if len(good):
                    best_scores = np.append(best_scores, scores[good])
                    best_ids = np.append(best_ids, page["ids"][first + good])
                    order = np.lexsort((best_ids, -best_scores))[:k]
                    best_scores, best_ids = best_scores[order], best_ids[order]
                    if len(order) == k and best_scores[-1] > least:
                        least = float(best_scores[-1])
                        reach = np.sqrt(max(whole * (1 + ROUNDING) - 2.0 * least, 0.0))
                continue
            radii, near = page["radii"], np.arange(last)
            if apart is not None:
                near = np.flatnonzero(np.abs(page["apart"] - apart) - radii <= reach)
            distances = _apart(page["points"][near], point)
            for entry, distance in zip(near, distances):
                if distance - radii[entry] <= reach:
                    heapq.heappush(ahead, (max(distance - radii[entry], 0.0), page["below"][entry], distance))
        return best_scores, best_ids


# ------------------------------------------------------------------ all trees


def _spread(rows: DataFrame, routes: np.ndarray) -> DataFrame:
    """``rows`` with the number of the nearest routing vector."""

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series(_nearest(_matrix(vectors, routes.shape[1]), routes).astype(np.int32))

    return rows.withColumn("route", nearest("vector"))


def _stored(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The tree of one shard, a row per page."""
    width = max(map(len, rows["vector"]))
    pages = pd.DataFrame(build_pages(rows["vec_id"].to_numpy(), _matrix(rows["vector"], width)))
    pages["vectors"] = [v.astype(np.int32).tobytes() for v in pages["vectors"]]
    return pages.assign(shard=key[0], width=width)[PAGE_COLUMNS]


def _tree(pages: pd.DataFrame) -> tuple[Tree, int]:
    width = int(pages["width"].iloc[0])
    found = pages.to_dict("records")
    for page in found:
        page["vectors"] = np.frombuffer(page["vectors"], dtype=np.int32).reshape(-1, width).astype(np.float64)
    return Tree(found), width


def _each(count: int) -> Column:
    """A row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))


def _searched(queries: DataFrame, pages: DataFrame, k: int, blocks: int) -> DataFrame:
    """(query_id, vec_id, score): the k best of each query in each shard that it is sent to.
    Queries meet a shard in blocks, so that no task has all of them."""

    def run(key: tuple, asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree, width = _tree(stored)
        found = []
        for query_id, vector, least in zip(asked["query_id"], _matrix(asked["vector"], width), asked["least"].fillna(-np.inf)):
            scores, ids = tree.search(query_id, vector, k, least)
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(found)

    dealt = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    copies = pages.withColumn("block", _each(blocks))
    return dealt.groupBy("shard", "block").cogroup(copies.groupBy("shard", "block")).applyInPandas(run, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def most_similar(
    rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the k rows of
    ``rows`` with the greatest inner product, exactly."""
    store = RunStore(rows.sparkSession)

    def whole(table: DataFrame) -> DataFrame:
        found = table.select(F.col(id_col).cast("bigint").alias("vec_id"), whole_vector(F.col(vector_col), scale).alias("vector"))
        return found.where("vec_id is not null and vector is not null").distinct()

    # Of equal vectors, only the k + 1 with the least ids can be among the k best of a query.
    alike = Window.partitionBy("vector").orderBy("vec_id")
    entries = whole(rows).withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1).drop("n")
    entries = store.write(entries, "vectors")
    drawn = entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, min(ROUTES, entries.count() // SHARD)))
    routing = [r["vector"] for r in drawn.select("vector").collect()]
    if not routing:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    routes = _matrix(routing, max(map(len, routing)))

    routed = store.write(_spread(entries, routes), "routed")
    counts = dict(routed.groupBy("route").count().collect())
    parts = [max(1, -(-counts.get(r, 0) // SHARD)) for r in range(len(routing))]
    starts = np.cumsum([0, *parts]).tolist()

    def shard() -> Column:
        at = [F.get(F.array(*map(F.lit, numbers)), F.col("route")) for numbers in (starts, parts)]
        return (at[0] + F.pmod(F.xxhash64("vec_id"), at[1])).cast("bigint")

    pages = store.write(routed.withColumn("shard", shard()).groupBy("shard").applyInPandas(_stored, PAGES), "pages")
    asked = _spread(whole(queries), routes).withColumn("shard", shard())
    asked = store.write(asked.select(F.col("vec_id").alias("query_id"), "vector", "shard"), "queries")
    blocks = max(1, -(-asked.count() // QUERIES))

    near = _best(_searched(asked.withColumn("least", F.lit(None).cast("double")), pages, k, blocks), k)
    least = near.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
    sent = asked.join(store.write(least, "least"), "query_id", "left").withColumn("shard", _each(starts[-1]))
    return _best(_searched(sent, pages, k, blocks), k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings`` among all others."""
    rows = read_corpus(spark, folder, "embeddings")
    return most_similar(rows, rows.where("vec_id % 50 = 0"))
