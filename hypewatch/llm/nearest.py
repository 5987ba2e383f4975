"""Exact nearest vectors by inner product, as a join over Voronoi cells.

Every vector belongs to the cell of its nearest pivot. Of each cell the distances of
its outermost and of its innermost members are known. As q.v lies within
|q| * |v - p| of q.p, these give, for a query, a score that its k best results
reach at least, and a score that no member of a cell can exceed. The query is sent
only to cells that can still hold a result, is solved in each, and the best results
of all cells are merged. Queries near the same or like pivots share blocks, as they ask the same
cells, and a cell's vectors are copied only to blocks that ask it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypewatch.session import materialize


def scaled(vector, scale: int = 1024):
    """floor(scale * x) of each component; NULL where one is missing or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int | None = None, rows: int = 20_000,
                 queries_per_block: int = 4_096) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank, vec_id, score.

    Both tables have columns vec_id and v (array<bigint>); rows where either is NULL take no
    part, and shorter vectors are filled up with zeros. A query is not compared with
    rows of its own vec_id. Ties go to the smaller vec_id. Scores are exact up to 2^53.

    Cells with more than ``rows`` vectors are solved in parts, and more than
    ``queries_per_block`` queries in blocks. The driver holds the pivots and
    the k + 1 smallest distances of each cell. Without ``pivots``, there are a quarter of the
    square root of the number of vectors, from 64 to 512.
    """
    vectors, queries = (df.where("vec_id is not null and v is not null") for df in (vectors, queries))
    wide, total = vectors.agg(F.max(F.size("v")), F.count("*")).first()
    pivots = pivots or min(512, max(64, int(total ** 0.5 / 4)))
    if not wide:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    fill = F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(wide) - F.size("v"))).alias("v")
    vectors, queries = (df.select("vec_id", fill) for df in (vectors, queries))
    chosen = vectors.select("v").distinct().orderBy(F.xxhash64("v"), "v").limit(pivots).toPandas()["v"]
    centre = np.stack(chosen.to_list()).astype(np.float64)

    def place(batches):
        for batch in batches:
            v = _matrix(batch.column(1), wide)
            apart = np.maximum(0, (v * v).sum(1)[:, None] + (centre * centre).sum(1) - 2 * v @ centre.T)
            cell = apart.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(np.sqrt(apart[np.arange(len(v)), cell]))],
                ["vec_id", "v", "cell", "distance"])

    placed = materialize(vectors.mapInArrow(place, "vec_id bigint, v array<bigint>, cell int, distance double"))
    own = placed.groupBy("vec_id").count().agg(F.max("count")).first()[0]  # rows that may be the query's own
    size = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas().set_index("cell")
    inner = (placed.select("cell", "distance", F.row_number().over(Window.partitionBy("cell").orderBy("distance")).alias("i"))
             .where(F.col("i") <= k + own).toPandas())
    held, near = inner["cell"].to_numpy(), inner["distance"].to_numpy()
    cells = size.index.to_numpy()
    radius, parts = size["radius"].to_numpy(), -(-size["n"].to_numpy() // rows)

    def asks(q):
        """For each row of q, which of the cells can hold one of its results."""
        dot, norm = q @ centre.T, np.sqrt((q * q).sum(1))[:, None]
        sure, last = dot[:, held] - norm * near, k + own
        floor = np.partition(sure, -last, axis=1)[:, -last] if sure.shape[1] >= last else np.full(len(q), -np.inf)
        return dot[:, cells] + norm * radius >= (floor - 1)[:, None]

    def route(batches):
        for batch in batches:
            q = _matrix(batch.column("v"), wide)
            row, at = np.nonzero(np.concatenate([asks(q[low:low + 512]) for low in range(0, len(q), 512)] or [np.zeros((0, len(cells)), bool)]))
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(cells[at].astype(np.int32))],
                                             ["vec_id", "v", "block", "cell"])

    def solve(data: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(data) and len(asked):
            ids, names = data["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, v = ids[order], _matrix(data["v"], wide)[order]
            for low in range(0, len(asked), 256):
                score = _matrix(asked["v"].slice(low, 256), wide) @ v.T
                for name, row in zip(names[low:low + 256], score, strict=True):
                    row[ids == name] = -np.inf
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    at = np.flatnonzero((row >= least) & (row > -np.inf))
                    at = at[np.argsort(-row[at], kind="stable")][:k]
                    found["query_id"].append(np.full(len(at), name))
                    found["vec_id"].append(ids[at])
                    found["score"].append(row[at].astype(np.int64))
        return pa.table({n: pa.array(np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64)) for n, x in found.items()})

    def by_cell(numbers):
        return F.element_at(F.array(*[F.lit(int(n)).cast("bigint") for n in numbers]), F.col("cell") + 1)

    homes = materialize(queries.mapInArrow(place, "vec_id bigint, v array<bigint>, cell int, distance double"))
    sizes = homes.groupBy("cell").count().toPandas().set_index("cell")["count"].reindex(range(len(centre)), fill_value=0).to_numpy()
    # Queries stand in a row, those of like pivots side by side, and blocks are cut from this row.
    like = np.argsort(centre @ np.linalg.svd(centre - centre.mean(0), full_matrices=False)[2][0])
    first = np.zeros(len(centre), np.int64)
    first[like[1:]] = np.cumsum(sizes[like])[:-1]
    spot = by_cell(first) + F.pmod(F.xxhash64("vec_id"), by_cell(np.maximum(1, sizes)))
    part = by_cell(np.maximum(1, np.bincount(cells, parts, len(centre))))
    routed = (homes.select("vec_id", "v", F.floor(spot / queries_per_block).cast("int").alias("block"))
              .mapInArrow(route, "vec_id bigint, v array<bigint>, block int, cell int"))
    task = ["cell", "part", "block"]
    asked = routed.withColumn("part", F.explode(F.sequence(F.lit(0), part.cast("int") - 1)))
    # One row for each cell, with the few numbers of the blocks that ask it.
    asking = materialize(routed.groupBy("cell").agg(F.collect_set("block").alias("blocks")))
    data = (placed.select("vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id", F.lit(3)), part).cast("int").alias("part"))
            .join(F.broadcast(asking), "cell").select("vec_id", "v", "cell", "part", F.explode("blocks").alias("block")))
    found = data.groupBy(*task).cogroup(asked.groupBy(*task)).applyInArrow(solve, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
