"""Exact top-k search by distributed histogram selection.

Every query is scored against every candidate.  Rounds of score histograms
narrow down each query's k-th highest score; a last pass keeps what reaches
it and breaks ties by id.  Tasks score blocks of bounded size, so neither
all queries nor all candidates are ever in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwave.session import checkpointed

BINS = 4096
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def quantized(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``vector``: floor(scale * component), as doubles without a
    fraction.  Null vectors and those with a null, NaN or infinite component
    are left out."""
    component = F.col("v")
    return (vectors.select(F.col(id_column).cast("bigint").alias("id"),
                           F.col(vector_column).cast("array<double>").alias("v"))
            .where("id is not null and v is not null")
            .where(~F.coalesce(F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False)))
            .select("id", F.transform(component, lambda x: F.floor(x * F.lit(float(scale))).cast("double")).alias("vector")))


def _matrix(table: pa.Table, name: str = "vector") -> np.ndarray:
    lists = table.column(name).combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products.  Products beyond what doubles hold
    exactly are worked out with whole numbers and end at a long's bounds."""
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if largest < 2.0 ** 53:
        return (queries @ candidates.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m.tolist()], dtype=object) for m in (queries, candidates)]
    return np.clip(whole[0] @ whole[1].T, LOWEST, HIGHEST).astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, block: int = 4096, query_block: int = 512) -> DataFrame:
    """Each query's ``k`` highest inner products among ``vectors``.

    Both frames hold ``id`` and ``vector`` as ``quantized`` makes them.  A
    query is not compared with rows of its own id, nor with vectors of another
    length; of queries that share an id, the smallest vector is asked.  Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, ties
    to the smaller id; fewer rows where there are fewer candidates.
    """
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    n, m = vectors.count(), queries.count()
    slabs, groups = max(1, -(-n // block)), max(1, -(-m // query_block))
    size = F.size("vector")
    cells = (vectors.withColumn("dims", size)
             .withColumn("slab", F.pmod(F.xxhash64("id"), F.lit(slabs)))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    asked = queries.withColumn("dims", size).withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    bound = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0] or 0.0
    limit = int(min(bound * bound + 1, float(1 << 61)))
    width = 1
    while width * BINS < 2 * limit + 1:
        width *= BINS
    state = asked.select("id", "dims", "group", "vector", F.lit(-limit).cast("bigint").alias("low"),
                         F.lit(k).cast("bigint").alias("need"))
    keys = ["slab", "group", "dims"]

    def spread(state: DataFrame) -> DataFrame:
        return state.withColumn("slab", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slabs - 1).cast("bigint"))))

    def counted(width: int):
        def count(left: pa.Table, right: pa.Table) -> pa.Table:
            if not left.num_rows or not right.num_rows:
                return HISTOGRAM.empty_table()
            ids, low, need = (left.column(c).to_numpy() for c in ("id", "low", "need"))
            scores = _scores(_matrix(left), _matrix(right))
            own = ids[:, None] == right.column("id").to_numpy()[None, :]
            bins = (np.clip(scores, -limit, limit) - low[:, None]) // width
            bins[own | (bins < 0) | (bins >= BINS)] = -1
            flat = (bins + 1 + np.arange(len(ids))[:, None] * (BINS + 1)).ravel()
            counts = np.bincount(flat, minlength=len(ids) * (BINS + 1)).reshape(len(ids), -1)[:, 1:]
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            row, bin_ = np.nonzero((counts > 0) & (above < need[:, None]))
            return pa.table({"id": ids[row], "bin": bin_.astype(np.int64), "n": counts[row, bin_].astype(np.int64)})
        return count

    above = Window.partitionBy("id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    while True:
        histogram = (spread(state).groupBy(*keys).cogroup(cells.groupBy(*keys))
                     .applyInArrow(counted(width), "id bigint, bin bigint, n bigint")
                     .groupBy("id", "bin").agg(F.sum("n").alias("n"))
                     .withColumn("above", F.coalesce(F.sum("n").over(above), F.lit(0))))
        found = (histogram.join(state.select("id", "need"), "id").where("above < need and above + n >= need")
                 .select("id", "bin", "above"))
        state = checkpointed(state.join(found, "id", "left").select(
            "id", "dims", "group", "vector",
            F.expr(f"low + coalesce(bin, 0) * {width}L").alias("low"), F.expr("need - coalesce(above, 0)").alias("need")))
        if width == 1:
            break
        width //= BINS

    def kept(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return RESULT.empty_table()
        order = np.argsort(right.column("id").to_numpy(), kind="stable")
        ids, low, need = (left.column(c).to_numpy() for c in ("id", "low", "need"))
        others = right.column("id").to_numpy()[order]
        scores = _scores(_matrix(left), _matrix(right)[order])
        other = ids[:, None] != others[None, :]
        tied = (scores == low[:, None]) & other
        tied &= np.cumsum(tied, axis=1) <= need[:, None]
        row, column = np.nonzero(((scores > low[:, None]) & other) | tied)
        return pa.table({"query_id": ids[row], "id": others[column], "score": scores[row, column]})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (spread(state).groupBy(*keys).cogroup(cells.groupBy(*keys))
            .applyInArrow(kept, "query_id bigint, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


HISTOGRAM = pa.schema([("id", pa.int64()), ("bin", pa.int64()), ("n", pa.int64())])
RESULT = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
