"""Nearest vectors by inner product, from randomly rotated one-bit codes.

Every vector is turned by one random rotation and kept as the signs of its
coordinates (one packed bit each) with two scalars: its length, and how well
the signs fit it.  Signs and scalars estimate its inner product with a query
and bound the error of that estimate.  Only vectors whose upper bound reaches
the query's k-th best lower bound are compared exactly, in double precision.

Vectors and queries are dealt into blocks of bounded size, and each pair of
blocks is one group of a shuffle, so no task holds all of either side.
Equal vectors are one entry with their ``k + 1`` smallest ids, as only those
can be among the ``k`` nearest.
"""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from hazeline.llm.storage import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 12
# Width of the error bound, in standard deviations of the estimate's error.
BOUND = 1.9
_ROTATIONS: dict[int, np.ndarray] = {}
_RESULT = "query_id long, query_key long, vec_id long, score double"


def rotation(size: int) -> np.ndarray:
    """The same random orthogonal matrix in every worker."""
    if size not in _ROTATIONS:
        q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
        _ROTATIONS[size] = q * np.sign(np.diag(r))
    return _ROTATIONS[size]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their lengths, and the cosine between each and its signs."""
    turned = vectors @ rotation(vectors.shape[1])
    length = np.linalg.norm(vectors, axis=1)
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(1) / (length * np.sqrt(vectors.shape[1]))


@F.arrow_udf(StructType([StructField("code", BinaryType()), StructField("length", DoubleType()), StructField("fit", DoubleType())]))
def _codes(vectors: pa.Array) -> pa.Array:
    sizes = np.diff(vectors.offsets.to_numpy())
    code, length, fit = [b""] * len(vectors), np.zeros(len(vectors)), np.zeros(len(vectors))
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        bits, length[at], fit[at] = encode(_matrix(vectors.take(pa.array(at))))
        for i, row in zip(at.tolist(), bits):
            code[i] = row.tobytes()
    return pa.StructArray.from_arrays([pa.array(code, pa.binary()), pa.array(length), pa.array(fit)], ["code", "length", "fit"])


def _search(k: int, bound: float, base: pa.Table, queries: pa.Table) -> pa.Table:
    """The ``k`` nearest of one block of vectors for every query of one block."""
    out: list[tuple] = []
    if base.num_rows and queries.num_rows:
        vectors, asked = _matrix(base["vector"]), _matrix(queries["vector"])
        size = vectors.shape[1]
        packed = np.frombuffer(b"".join(base["code"].to_pylist()), np.uint8).reshape(len(vectors), -1)
        signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
        length, fit = base["length"].to_numpy(), base["fit"].to_numpy()
        scale = (length / (fit * np.sqrt(size))).astype(np.float32)
        error = (bound * length * np.sqrt(np.maximum(0, 1 - fit**2)) / (fit * np.sqrt(max(1, size - 1)))).astype(np.float32)
        ids, own, keys = base["ids"].to_pylist(), queries["query_id"].to_pylist(), queries["query_key"].to_pylist()
        turned = (asked @ rotation(size)).astype(np.float32)
        for first in range(0, len(asked), 64):
            estimate = turned[first : first + 64] @ signs.T * scale
            slack = np.linalg.norm(asked[first : first + 64], axis=1).astype(np.float32)[:, None] * error
            low, high = estimate - slack, estimate + slack
            least = np.partition(low, -(k + 1), axis=1)[:, -(k + 1)] if len(vectors) > k + 1 else np.full(len(low), -np.inf)
            for i, chosen in enumerate(high >= least[:, None], first):
                near = np.flatnonzero(chosen)
                score = vectors[near] @ asked[i]
                order = np.argsort(-score, kind="stable")
                last = score[order[min(k, len(order) - 1)]]
                found = [(s, v) for s, j in zip(score[order].tolist(), near[order].tolist()) if s >= last for v in ids[j] if v != own[i]]
                found.sort(key=lambda x: (-x[0], x[1]))
                out += [(own[i], keys[i], v, s) for s, v in found[:k]]
    columns = list(zip(*out)) or [()] * 4
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "query_key", "vec_id", "score"])


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector: str = "embedding", bound: float = BOUND,
) -> DataFrame:
    """The ``k`` nearest other vectors of each query row: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Rows with unusable vectors or without id take no part, repeated rows
    count once, and only vectors of equal length are compared.
    """
    rows = table.where(F.col(id_col).isNotNull() & usable(F.col(vector))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).distinct()
    asked = rows.where("asks").select(F.col("id").alias("query_id"), F.xxhash64("vector").alias("query_key"), "vector")
    first = Window.partitionBy("vector").orderBy("id")
    entries = rows.withColumn("r", F.row_number().over(first)).where(F.col("r") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    index = written(entries.withColumn("_c", _codes("vector")).select("vector", "ids", "_c.*"), "vector-codes")
    asked = written(asked, "vector-queries")
    n_base, n_asked = max(1, -(-index.count() // BLOCK_VECTORS)), max(1, -(-asked.count() // BLOCK_QUERIES))
    size, own = F.size("vector").alias("size"), F.xxhash64("vector")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    base = index.select("*", size, F.pmod(own, F.lit(n_base)).cast("int").alias("p"), every(n_asked).alias("q"))
    queries = asked.select("*", size, every(n_base).alias("p"), F.pmod(own, F.lit(n_asked)).cast("int").alias("q"))
    search = partial(_search, k, bound)
    found = base.groupBy("size", "p", "q").cogroup(queries.groupBy("size", "p", "q")).applyInArrow(lambda a, b: search(a, b), _RESULT)
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
