"""Clusters of vectors around centroids, in whole numbers throughout.

Components are scaled and rounded down once, so distances and sums are exact and
every run agrees, however the rows are dealt out.  In each round the centroids
are literals of one projection: ``zip_with`` and ``aggregate`` give the distance
to each, ``array_min`` chooses the cluster, and plain column sums per cluster
give the new centroids.  Sums combine before their shuffle, so a cluster or a
vector with a third of all rows is no burden, and only one row per cluster
reaches the driver.

Defined cases: a vector that is null, has another number of components than
asked for, or holds a null or non-finite component takes no part and has no row;
repeated rows each count and each have a row; with fewer vectors than clusters
there are as many clusters as vectors; ties go to the smaller cluster number.
Scaled components should stay below 2**28 in size, so that distances fit a long.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinechrono.llm.corpus import read_corpus
from cinechrono.session import RunStore

DIMENSIONS, CLUSTERS, ROUNDS, SCALE = 64, 8, 10, 1024


def whole_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component x, taken as a double; null unless all
    components are finite numbers."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale).cast("bigint")))


def _distance(vector: Column, centroid: Sequence[int]) -> Column:
    at = F.array(*[F.lit(c).cast("bigint") for c in centroid])
    squares = F.zip_with(vector, at, lambda x, c: (x - c) * (x - c))
    return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, x: total + x)


def _nearest(vector: Column, centroids: Sequence[Sequence[int]]) -> Column:
    """(distance, cluster) of the nearest centroid."""
    choices = [F.struct(_distance(vector, c).alias("distance"), F.lit(j).alias("cluster")) for j, c in enumerate(centroids)]
    return F.array_min(F.array(*choices))


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the rounded-down mean of its vectors; one without any stays."""
    near = vectors.select(_nearest(F.col("vector"), centroids)["cluster"].alias("cluster"), "vector")
    sums = [F.sum(F.get("vector", F.lit(d))) for d in range(len(centroids[0]))]
    means = list(centroids)
    for cluster, count, *totals in near.groupBy("cluster").agg(F.count("*"), *sums).collect():
        means[cluster] = [total // count for total in totals]
    return means


def clustered(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = DIMENSIONS,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: int = 3,
) -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance) of every vector that takes part, and the final centroids.

    The vectors whose id, written after the seed, has the least SHA-256 are the
    first centroids."""
    whole = rows.select(F.col(id_col).alias("vec_id"), whole_vector(F.col(vector_col), scale).alias("vector"))
    vectors = RunStore(rows.sparkSession).write(whole.where(F.size("vector") == dimensions), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [list(r["vector"]) for r in vectors.orderBy(draw, "vector").limit(clusters).select("vector").collect()]
    if not centroids:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    for _ in range(rounds):
        moved = _moved(vectors, centroids)
        if moved == centroids:
            break
        centroids = moved
    near = vectors.select("vec_id", _nearest(F.col("vector"), centroids).alias("near"))
    return near.select("vec_id", "near.cluster", "near.distance"), centroids


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every row of ``embeddings``, with the sums
    of distances in its cluster and overall and a digest of its centroid."""
    found, centroids = clustered(read_corpus(spark, folder, "embeddings"))
    found = RunStore(spark).write(found, "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    columns = {
        "cluster_inertia": F.array(*[F.lit(inertia.get(j, 0)).cast("bigint") for j in range(len(centroids))]),
        "inertia": F.lit(sum(inertia.values())).cast("bigint"),
        "centroid_sha256": F.array(*[F.lit(sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids]),
    }
    at = F.col("cluster")
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(columns["cluster_inertia"].cast("array<bigint>"), at).alias("cluster_inertia"),
        columns["inertia"].alias("inertia"),
        F.get(columns["centroid_sha256"].cast("array<string>"), at).alias("centroid_sha256"),
    )
