"""Near copies among embeddings, found by Euclidean p-stable hashing.

Vectors are scaled to length 1, so a cosine is a distance.  A hash projects a
vector on a random direction and cuts the line into cells; a table joins
several hashes into one bucket key.  Vectors that share a bucket of any table
are compared exactly, in double precision.  The number of hashes grows with
the logarithm of the largest label, so chance meetings stay rare, and the
number of tables follows from the share of pairs that may be missed.

Only vectors in shared buckets travel.  A large bucket is cut into blocks that
meet pairwise, a pair counts in the first table where it meets, and tasks
return one row per vector (its links and the least vector it is joined to),
never the pairs.
"""

from __future__ import annotations

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.components import connected_components
from hazeline.llm.neighbours import usable
from hazeline.llm.storage import written
from hazeline.llm.words import mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COSINE = 0.98
# Chance to miss a pair whose cosine is just the least one; closer pairs are missed far more rarely.
MISSED = 1e-4
# Cells are this many times as wide as the distance of such a pair.
CELL = 10.0
BLOCK_VECTORS = 2048
PILE_VECTORS = 8192


def meeting_chance(distance: float, width: float) -> float:
    """How likely one hash with cells of ``width`` puts two vectors at ``distance`` in one cell."""
    cells = width / distance
    return 1 - math.erfc(cells / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * cells) * (1 - math.exp(-(cells**2) / 2))


def table_sizes(vectors: int, cosine: float, missed: float = MISSED) -> tuple[int, int, float]:
    """Tables, hashes per table and cell width for labels of up to ``vectors`` vectors."""
    distance = math.sqrt(2 - 2 * cosine)
    width = CELL * distance
    hashes = math.ceil((math.log(max(vectors, 1)) + 3) / -math.log(meeting_chance(math.sqrt(2), width)))
    tables = math.ceil(math.log(missed) / math.log1p(-(meeting_chance(distance, width) ** hashes)))
    return tables, hashes, width


def _units(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_keys(units: np.ndarray, tables: int, hashes: int, width: float) -> np.ndarray:
    """The bucket key of every vector in every table."""
    rng = np.random.default_rng(units.shape[1])
    lines, shift = rng.standard_normal((units.shape[1], tables * hashes)), rng.uniform(0, width, tables * hashes)
    odd = rng.integers(0, 1 << 63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.empty((len(units), tables), np.int32)
    for first in range(0, len(units), 1024):
        cells = np.floor((units[first : first + 1024] @ lines + shift) / width).astype(np.int64).view(np.uint64)
        keys[first : first + 1024] = (mix((cells.reshape(-1, tables, hashes) * odd).sum(2)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return keys


def _hashed(vector: Column, tables: int, hashes: int, width: float) -> Column:
    @F.arrow_udf("array<int>")
    def keys(vectors: pa.Array) -> pa.Array:
        sizes = np.diff(vectors.offsets.to_numpy())
        out = np.empty((len(vectors), tables), np.int32)
        for size in np.unique(sizes).tolist():
            at = np.flatnonzero(sizes == size)
            out[at] = bucket_keys(_units(vectors.take(pa.array(at))), tables, hashes, width)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1, dtype=np.int32) * tables), pa.array(out.ravel()))

    return keys(vector)


def _joined(hit: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the nodes of both sides the least node that the hits join them to."""
    most = np.iinfo(np.int64).max
    while True:
        a = np.minimum(left, np.where(hit, right, most).min(1))
        b = np.minimum(right, np.where(hit, a[:, None], most).min(0))
        if (a == left).all() and (b == right).all():
            return a, b
        left, right = a, b


def _compare(cosine: float, key: tuple, pile: pa.Table) -> pa.Table:
    """Links of the vectors of some buckets: for each vector how many it has here, and the least one it is joined to."""
    pile = pile.combine_chunks().sort_by("bucket")
    unit = _units(pile["vector"].combine_chunks())
    keys = pile["keys"].combine_chunks().flatten().to_numpy().reshape(len(unit), -1)
    bucket, table, node, copies, second = (pile[c].to_numpy() for c in ("bucket", "table", "node", "copies", "second"))
    edges = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1, append=bucket[-1] - 1)) if len(bucket) else []
    links, joined = np.zeros(len(unit), np.int64), node.copy()
    for first, last in zip(edges[:-1], edges[1:]):
        rows = np.arange(first, last)
        within = second[first] < 0  # a block with itself, not two blocks of one bucket
        a, b = (rows, rows) if within else (rows[second[rows] == 0], rows[second[rows] == 1])
        if not len(a) or not len(b):
            continue
        hit = unit[a] @ unit[b].T >= cosine
        if within:
            np.fill_diagonal(hit, False)
        for earlier in range(table[first]):
            if not hit.any():
                break
            hit &= keys[a, earlier][:, None] != keys[b, earlier]
        if hit.any():
            links[a] += hit @ copies[b]
            if not within:
                links[b] += copies[a] @ hit
            low, high = _joined(hit, node[a], node[b])
            joined[a] = np.minimum(joined[a], low)
            joined[b] = np.minimum(joined[b], high)
    some = links > 0
    return pa.table({"node": node[some], "links": links[some], "joined": joined[some]})


def near_copies(table: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two rows link when their labels are equal and their cosine is ``cosine`` or
    more.  ``n_links`` counts the other rows linked directly, ``component_id``
    is the least id reachable by links, and ``kept`` marks the rows that carry
    it.  Rows without label, and vectors that are null, zero, or hold nulls or
    non-finite numbers, link with nothing; so do vectors of different length.
    Equal vectors are compared once and counted as often as they occur; a
    repeated id stands for each of its rows.  A row without id links like any
    other, but never names a component.  An empty table gives an empty result.
    """
    sound = usable(F.col(vector)) & F.col(label).isNotNull()
    rows = table.select(F.col(id_col).alias("_id"), F.col(label).alias("_label"), F.when(sound, F.col(vector)).alias("_vector"))
    same = ("_k1", "_k2")  # 128 bits that stand for a label and vector
    rows = rows.withColumn("_k1", F.xxhash64("_label", "_vector")).withColumn("_k2", F.xxhash64(F.lit(1), "_vector", "_label"))
    live = rows.where("_vector is not null")
    largest = live.groupBy("_label").count().agg(F.max("count")).first()[0] or 0
    sizes = table_sizes(largest, cosine)
    groups = live.groupBy(*same).agg(
        F.min("_id").alias("least"), F.count("*").alias("copies"), F.any_value("_label").alias("label"), F.any_value("_vector").alias("vector")
    )
    index = written(groups.select("*", F.monotonically_increasing_id().alias("node"), _hashed(F.col("vector"), *sizes).alias("keys")), "vector-buckets")

    place = ["label", "size", "table", "key"]
    met = index.select("node", "label", F.size("vector").alias("size"), F.posexplode("keys").alias("table", "key"))
    shared = written(met.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1"), "shared-buckets")
    blocks = F.ceil(F.col("n") / BLOCK_VECTORS)
    piles = 1 + (shared.agg(F.sum(F.col("n") * blocks)).first()[0] or 0) // PILE_VECTORS
    # At most one entry per table and vector.
    meetings = met.join(shared, place).groupBy("node").agg(F.collect_list(F.struct("table", blocks.cast("int").alias("blocks"))).alias("met"))
    sent = index.join(meetings, "node").select("*", F.inline("met")).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    sent = sent.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = (F.least("own", "other"), F.greatest("own", "other"))
    sent = sent.select(
        "node", "copies", "vector", "keys", "table", F.size("vector").alias("size"),
        F.when(pair[0] == pair[1], -1).when(F.col("own") == pair[0], 0).otherwise(1).alias("second"),
        F.xxhash64("label", F.size("vector"), "table", F.get("keys", F.col("table")), *pair).alias("bucket"),
    ).withColumn("pile", F.pmod("bucket", F.lit(piles)))
    compare = partial(_compare, cosine)
    found = sent.groupBy("size", "pile").applyInArrow(lambda key, pile: compare(key, pile), "node long, links long, joined long")
    found = written(found, "vector-links")

    parts = connected_components(found.where("node != joined").select(F.col("node").alias("a"), F.col("joined").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    several = index.select("node", *same, "least", "copies").join(links, "node", "left").join(parts, "node", "left")
    several = written(several.where("copies > 1 or links is not null"), "linked-vectors").withColumn("component", F.coalesce("component", "node"))
    least = several.groupBy("component").agg(F.min("least").alias("component_id"))
    several = several.join(least, "component").select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.join(several, list(same), "left")
    component = F.coalesce("component_id", "_id")
    return out.select(
        F.col("_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.coalesce(F.col("_id") == component, F.lit(False))).alias("kept"),
    )
