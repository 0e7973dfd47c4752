"""Find each query's nearest vectors: inverted lists with an adaptive scan of dimensions.

Vectors are grouped into lists around centroids, and a query looks only into
the nearest lists. How many these are is measured on the vectors themselves:
without clusters, neighbours lie in many lists. There, rotated vectors are compared a few dimensions at a
time. A random rotation spreads any difference evenly over the dimensions, so
the distance so far tells what the whole one will be; candidates that are
almost surely too far are abandoned early. Inner products are turned into
distances by one more dimension that gives all vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatflow.llm.common import read_table, written

#: Centroids are fitted on at most so many vectors, one for LIST_ROWS vectors and MOST_LISTS in all. A query is sent to each list that it opens, so lists grow rather than their number.
SAMPLE_ROWS, LIST_ROWS, MOST_LISTS = 16_384, 512, 512

#: Lists that a query looks into at least, and the share of true neighbours that the opened lists must hold for TRIALS queries.
LEAST_PROBES, HELD, TRIALS = 24, 0.95, 256

#: A task compares at most about so many vectors of a list with so many queries at once.
BLOCK_ROWS, BLOCK_QUERIES = 4096, 4096

#: Dimensions that are added to a distance at a time, and how far a distance may be off, as a share over the root of dimensions seen.
STEP, SLACK = 16, 1.6


def unit_rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(3).normal(size=(dimensions, dimensions)))[0].astype(np.float32)


def lengthened(vectors: np.ndarray, norm: float) -> np.ndarray:
    """vectors with one more dimension that makes them all norm long, so the nearest have the largest inner products."""
    missing = np.sqrt(np.maximum(norm**2 - (vectors.astype(np.float64) ** 2).sum(1), 0))
    return np.column_stack([vectors, missing]).astype(np.float32)


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """k-means; a centroid without vectors stays where it is."""
    centroids = sample[np.random.default_rng(5).choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        nearest = order_lists(sample, centroids, 1)[:, 0]
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centroids, np.float64)
        np.add.at(sums, nearest, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids).astype(np.float32)
    return centroids


def list_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid, less the vector's own square."""
    return (centroids**2).sum(1) - 2 * vectors @ centroids.T


def order_lists(vectors: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """The nearest count centroids of each vector, in no particular order."""
    return np.argpartition(list_distances(vectors, centroids), min(count, len(centroids)) - 1, axis=1)[:, :count]


def lists_to_open(asked: DataFrame, indexed: DataFrame, centroids: np.ndarray, count: int) -> int:
    """How many lists, nearest first, hold the share HELD of the count true neighbours.

    Some of asked (group, embedding) are compared with every vector of indexed
    (group, embedding, list).
    """
    trials = asked.orderBy(F.xxhash64("group")).limit(TRIALS).toArrow()
    if len(centroids) <= LEAST_PROBES or not trials.num_rows:
        return LEAST_PROBES
    queries, own = _matrix(trials.column("embedding")), trials.column("group").to_numpy()
    order = np.argsort(list_distances(np.column_stack([queries, np.zeros(len(queries), np.float32)]), centroids), axis=1)
    places = np.argsort(order, axis=1).astype(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, place = np.empty((len(queries), 0), np.float32), np.empty((len(queries), 0), np.int32)
        for batch in batches:
            if batch.num_rows:
                found = queries @ _matrix(batch.column("embedding")).T
                found[own[:, None] == batch.column("group").to_numpy()] = -np.inf
                score, place = np.hstack([score, found]), np.hstack([place, places[:, batch.column("list").to_numpy()]])
                top = np.argpartition(-score, min(count, score.shape[1]) - 1, axis=1)[:, :count]
                score, place = np.take_along_axis(score, top, 1), np.take_along_axis(place, top, 1)
        asker = np.repeat(np.arange(len(queries), dtype=np.int32), score.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(asker), pa.array(score.ravel()), pa.array(place.ravel())], names=["asker", "score", "place"])

    nearest = Window.partitionBy("asker").orderBy(F.desc("score"))
    rows = indexed.mapInArrow(run, "asker int, score float, place int").where(F.col("score") > float("-inf"))
    found = np.sort(rows.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count).select("place").toArrow().column(0).to_numpy())
    return max(LEAST_PROBES, int(found[int(np.ceil(HELD * len(found))) - 1]) + 1)


def scan_list(queries: np.ndarray, vectors: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """For each query the places of vectors that may be among its nearest count.

    The first vectors are measured in full and set the limit. The test then
    abandons a vector when its distance over the dimensions so far, scaled up to
    all of them, is beyond the limit by more than chance explains.
    """
    dimensions = vectors.shape[1]
    first = min(len(vectors), max(4 * count, 64))
    whole = (vectors[:first] ** 2).sum(1) - 2 * queries @ vectors[:first].T + (queries**2).sum(1)[:, None]
    rest = [np.ascontiguousarray(vectors[first:, at : at + STEP]) for at in range(0, dimensions, STEP)]
    for query, near in zip(queries, whole, strict=True):
        limit = np.partition(near, count - 1)[count - 1] if first >= count else np.inf
        alive, distance = np.arange(len(vectors) - first), np.zeros(len(vectors) - first, np.float32)
        for at, block in enumerate(rest):
            part = (block if at == 0 else block[alive]) - query[at * STEP : (at + 1) * STEP]
            distance = distance + np.einsum("ij,ij->i", part, part)
            seen = min(dimensions, (at + 1) * STEP)
            stay = distance * (dimensions / seen) <= limit * (1 + SLACK / np.sqrt(seen) * (seen < dimensions)) ** 2 + 1e-6
            alive, distance = alive[stay], distance[stay]
        yield np.concatenate([np.flatnonzero(near <= limit + 1e-6), alive + first])


def least_scores(queries: np.ndarray, sample: np.ndarray, count: int) -> np.ndarray:
    """A score for each query that at least count vectors of the sample reach, so the nearest count of all do too."""
    if len(sample) < count:
        return np.full(len(queries), -np.inf, np.float32)
    parts = (queries[at : at + 256] @ sample.T for at in range(0, len(queries), 256))
    return np.concatenate([np.partition(p, len(sample) - count, axis=1)[:, len(sample) - count] for p in parts])


def nearest_vectors(vectors: DataFrame, is_query, count: int = 20) -> DataFrame:
    """The count vectors with the largest inner products for each row of vectors (vec_id, embedding) where is_query is true.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the
    original vectors in double precision; ties go to the smaller vec_id. A query
    isn't its own neighbour. Rows take no part if vec_id or embedding is null,
    if a component is null or not finite, if all are zero, or if the length is
    not the most frequent one. Every other vector is indexed. Small tables are
    one list, so their results are exact. In others a query opens as many lists
    as it takes to find nine tenths of the neighbours, up to all of them.

    Equal vectors are searched once. No more than count + 1 of them can be
    among the nearest, so only as many ids are kept with each.
    """
    session = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable).select("vec_id", "embedding", is_query.alias("is_query"))
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return session.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("embedding") == lengths.n)

    same = Window.partitionBy("embedding").orderBy("vec_id")
    first_ids = rows.select("vec_id", "embedding").distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= count + 1)
    distinct = written(first_ids.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("group", F.get("ids", F.lit(0))))
    queries = written(rows.where("is_query").select("vec_id", "embedding").distinct().join(distinct.select("embedding", "group"), "embedding"))

    total, square = distinct.agg(F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()
    norm = float(np.sqrt(square))
    sample = distinct.orderBy(F.xxhash64("group")).limit(SAMPLE_ROWS).select("embedding").toArrow().column(0)
    lists = int(min(max(total // LIST_ROWS, 1), MOST_LISTS, len(sample)))
    known = session.sparkContext.broadcast(_matrix(sample))
    index = session.sparkContext.broadcast(fit_centroids(lengthened(_matrix(sample), norm), lists) if lists > 1 else np.zeros((1, lengths.n + 1), np.float32))

    def placed(probes: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    matrix = _matrix(batch.column("embedding"))
                    # What rounding may take from a score is allowed for.
                    least = np.zeros(len(matrix), np.float32) if probes == 1 else least_scores(matrix, known.value, count + 1) - np.float32(1e-5 * norm**2)
                    matrix = lengthened(matrix, norm) if probes == 1 else np.column_stack([matrix, np.zeros(len(matrix), np.float32)])
                    found = order_lists(matrix, index.value, probes)
                    row = pa.array(np.repeat(np.arange(len(matrix)), found.shape[1]))
                    yield pa.RecordBatch.from_arrays([batch.column("group").take(row), batch.column("embedding").take(row), pa.array(found.ravel().astype(np.int64)), pa.array(least).take(row)], names=["group", "embedding", "list", "least"])

        return run

    shape = "group bigint, embedding array<float>, list bigint, least float"
    floats = F.col("embedding").cast("array<float>").alias("embedding")
    indexed = written(distinct.select("group", floats).mapInArrow(placed(1), shape))
    asking = queries.select("group", floats).distinct()
    asked = asking.mapInArrow(placed(lists_to_open(asking, indexed, index.value, count)), shape)
    blocks = indexed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    parts = asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("parts"))
    sizes = F.broadcast(written(blocks.join(parts, "list")))  # a row for each list, so MOST_LISTS at most

    def spread(side: DataFrame, own: str, other: str, columns: tuple[str, str]) -> DataFrame:
        """Each row in one of its side's parts, against every part of the other side."""
        mine = F.pmod(F.xxhash64("group"), F.col(own)).alias(columns[0])
        return side.join(sizes, "list").select("group", "embedding", "list", "least", mine, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(columns[1]))

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        rows = []
        if asking.num_rows and held.num_rows:
            query, vector = _matrix(asking.column("embedding")), _matrix(held.column("embedding"))
            turn = unit_rotation(query.shape[1] + 1)
            turned = np.column_stack([query, np.zeros(len(query), np.float32)]) @ turn, lengthened(vector, norm) @ turn
            ids, exact = held.column("group").to_numpy(), vector.astype(np.float64)
            for asker, one, least, places in zip(asking.column("group").to_numpy(), query.astype(np.float64), asking.column("least").to_numpy(), scan_list(*turned, count + 1), strict=True):
                scores = exact[places] @ one
                places, scores = places[scores >= least], scores[scores >= least]
                best = np.lexsort([ids[places], -scores])[: count + 1]
                rows.append((np.full(len(best), asker), ids[places][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["asker", "group", "score"])

    key = ["list", "block", "part"]
    left = spread(asked, "parts", "blocks", ("part", "block")).groupBy(key)
    found = left.cogroup(spread(indexed, "blocks", "parts", ("block", "part")).groupBy(key)).applyInArrow(search, "asker bigint, group bigint, score double")

    def best(df: DataFrame, by: str, id_: str, most: int) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), id_))).where(F.col("rank") <= most)

    near = best(found, "asker", "group", count + 1).select("asker", "group", "score")
    members = near.join(distinct.select("group", "ids"), "group").select("asker", F.explode("ids").alias("vec_id"), "score")
    members = best(members, "asker", "vec_id", count + 1).select("asker", "vec_id", "score")
    pairs = queries.select(F.col("vec_id").alias("query_id"), F.col("group").alias("asker")).join(members, "asker").where("query_id <> vec_id")
    return best(pairs, "query_id", "vec_id", count).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An array of equally long lists as a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(whole), -1)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id in the embeddings table."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
