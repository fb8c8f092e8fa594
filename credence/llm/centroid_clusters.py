"""Clusters of embedding vectors around centroids, in whole numbers.

Vectors are scaled to integers once, so distances, sums and centroids are exact
and every run gives the same clusters, however the rows are spread.  Each round
is one pass of built-in expressions: the distances to the centroids, which the
plan holds as literal arrays, choose a vector's cluster, and column sums per
cluster give the next centroids.  Only those sums, one row per cluster, reach
the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.session import stored
from credence.sources.tables import table_path

#: Larger components count as this, so that 64 squared differences fit a long.
LARGEST = 1 << 27

Centroids = list[list[int]]


def whole_vectors(rows: DataFrame, size: int = 64, scale: int = 1024) -> DataFrame:
    """vec_id and vector (array<long>) of each usable embedding.

    A component x turns into floor(scale * x), at most 2^27 either way.
    Vectors of another size or with a null, NaN or infinite component are left
    out.  Repeated rows all count.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(
        F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), F.lit(float(scale)) * x.cast("double")))))
    return rows.where((F.size("embedding") == size) & finite).select("vec_id", whole.alias("vector"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> Centroids:
    """The vectors of the smallest SHA-256 of ``seed:vec_id``, in that order."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.select(draw.alias("draw"), "vector").orderBy(F.asc_nulls_last("draw"), "vector")
    return [row["vector"] for row in chosen.limit(count).collect()]


def nearest(centroids: Centroids) -> Column:
    """Distance of ``vector`` to its nearest centroid and that centroid's number.

    The smaller number wins ties.  Written as SQL text, which takes one call
    where hundreds of literals would take one each.
    """
    def squared(centroid: list[int]) -> str:
        values = ", ".join(f"{value}L" for value in centroid)
        return (f"aggregate(zip_with(vector, array({values}), (a, b) -> (a - b) * (a - b)), 0L, "
                "(total, part) -> total + part)")

    return F.expr("array_min(array(" + ", ".join(
        f"named_struct('distance', {squared(centroid)}, 'cluster', {number})"
        for number, centroid in enumerate(centroids)) + "))")


def move_centroids(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid replaced by the floored mean of the vectors nearest to it."""
    columns = ", ".join(f"sum(vector[{i}])" for i in range(len(centroids[0])))
    sums = (vectors.select(nearest(centroids)["cluster"].alias("cluster"), "vector")
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.expr(f"array({columns})").alias("sums")))
    moved = list(centroids)
    for row in sums.collect():
        moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return moved


def fit_centroids(vectors: DataFrame, count: int = 8, rounds: int = 10, seed: int = 3) -> Centroids:
    """Centroids after ``rounds`` rounds; a round that moves none is the last."""
    centroids = first_centroids(vectors, count, seed)
    for _ in range(rounds if centroids else 0):
        moved = move_centroids(vectors, centroids)
        if moved == centroids:
            break
        centroids = moved
    return centroids


def cluster_vectors(rows: DataFrame, count: int = 8, rounds: int = 10, seed: int = 3,
                    size: int = 64, scale: int = 1024) -> tuple[DataFrame, Centroids]:
    """vec_id, cluster and squared distance of each usable vector, and the centroids.

    Fewer vectors than ``count`` give as many clusters; an empty table none.
    """
    vectors = stored(whole_vectors(rows, size, scale), "vectors")
    centroids = fit_centroids(vectors, count, rounds, seed)
    near = nearest(centroids or [[0] * size])
    return vectors.select("vec_id", near.alias("near")).select(
        "vec_id", F.col("near.cluster").alias("cluster"), F.col("near.distance").alias("distance")), centroids


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding, with the summed distances and the centroid's digest."""
    members, centroids = cluster_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
    members = stored(members, "clusters")
    digests = spark.createDataFrame(
        [(number, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
         for number, centroid in enumerate(centroids)], "cluster int, centroid_sha256 string")
    # One row per cluster.
    sums = members.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.try_sum("cluster_inertia").alias("inertia"))
    return (members.join(F.broadcast(sums), "cluster").join(F.broadcast(digests), "cluster")
            .crossJoin(F.broadcast(total))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
