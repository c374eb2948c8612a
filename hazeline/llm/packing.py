"""Best-fit packing of pieces into sequences of fixed capacity, in synchronous rounds.

Every round sorts the unplaced pieces and the gaps of open sequences together
by size, largest first, over range partitions.  Each partition sweeps its
rows once and gives every piece the smallest gap that still holds it, putting
what remains of the gap back.  Pieces and gaps left over by the partitions
are then matched across them by rank, like brackets: the last gap opened is
the smallest that fits.  Gaps are updated and the next round begins.

When a round places few pieces, the longest ones open as many new sequences
as the unplaced tokens need at least.  The state of each round is a written
table; only counts per partition and per length reach the Spark driver.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.storage import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_SWEEP = 100_000
STALLED = 0.05
MAX_ROUNDS = 500
_SWEPT = "what string, part int, rank long, id long, size long, bin long, offset long"
_NAMES = ["what", "part", "rank", "id", "size", "bin", "offset"]


def best_fit_sweep(rows: Iterator[tuple[int, int | None, int]], capacity: int, part: int) -> Iterator[tuple]:
    """One pass over ``(size, piece or None, sequence)`` in descending size, gaps first among equals.

    Yields ``placed`` pieces, pieces ``unmet`` by any gap seen, gaps still
    ``open`` (all of them hold any smaller piece), and ``rest`` gaps that are
    smaller than what this pass has reached.  The first two kinds of leftovers
    are ranked in the order in which they arose.
    """
    gaps: list[tuple[int, int]] = []  # the smallest last
    rest: list[tuple[int, int]] = []  # negated, the largest first
    unmet = 0
    for size, piece, sequence in rows:
        while rest and -rest[0][0] >= size:
            left, at = heapq.heappop(rest)
            gaps.append((-left, at))
        if piece is None:
            gaps.append((size, sequence))
        elif gaps:
            gap, at = gaps.pop()
            yield "placed", part, 0, piece, size, at, capacity - gap
            if gap > size:
                heapq.heappush(rest, (size - gap, at))
        else:
            yield "unmet", part, unmet, piece, size, None, None
            unmet += 1
    for rank, (gap, at) in enumerate(gaps):
        yield "open", part, rank, None, gap, at, None
    for left, at in rest:
        yield "rest", part, 0, None, -left, at, None


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], _NAMES)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], _NAMES)


def _sweep(pieces: DataFrame, gaps: DataFrame, capacity: int) -> DataFrame:
    rows = pieces.select("size", "id", F.lit(None).cast("long").alias("bin")).union(gaps.select("size", F.lit(None).cast("long"), "bin"))
    parts = max(1, -(-rows.count() // ROWS_PER_SWEEP))
    rows = rows.withColumn("salt", F.xxhash64("id", "bin"))
    dealt = rows.coalesce(1) if parts == 1 else rows.repartitionByRange(parts, F.desc("size"), F.asc("salt"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(3))))
        yield from _batches(best_fit_sweep(rows, capacity, TaskContext.get().partitionId()))

    ordered = dealt.sortWithinPartitions(F.desc("size"), F.col("id").isNotNull(), "salt").select("size", "id", "bin")
    return written(ordered.mapInArrow(run, _SWEPT), "packing-sweep")


def _match_leftovers(swept: DataFrame, capacity: int) -> DataFrame:
    """Leftovers of all partitions, pieces matched to the smallest gap of an earlier partition that is still open.

    Open gaps form a stack over the partitions.  ``level`` is a gap's height
    in it; a piece takes the gap at the height it finds on top.
    """
    counts = {}
    for r in swept.where("what IN ('unmet', 'open')").groupBy("part", "what").count().collect():
        counts.setdefault(r["part"], {})[r["what"]] = r["count"]
    heights, height = [], 0
    for part in sorted(counts):
        left = max(0, height - counts[part].get("unmet", 0))
        heights.append((part, height, left))
        height = left + counts[part].get("open", 0)
    levels = swept.sparkSession.createDataFrame(heights, "part int, before long, after long")
    left = swept.where("what IN ('unmet', 'open')").join(levels, "part").withColumn(
        "level", F.when(F.col("what") == "open", F.col("after") + F.col("rank")).otherwise(F.col("before") - 1 - F.col("rank"))
    )
    unmet = left.where("level < 0").select("what", "id", "size", "bin", "offset")
    turn = Window.partitionBy("level").orderBy("part", F.desc("what"))  # at one height gaps and pieces alternate
    seen = left.where("level >= 0").select(
        "*", F.lag(F.struct("what", "size", "bin")).over(turn).alias("gap"), F.lead(F.struct("what", "size")).over(turn).alias("next")
    )
    placed = seen.where("what = 'unmet'").select(
        F.lit("placed").alias("what"), "id", "size", F.col("gap.bin").alias("bin"), (capacity - F.col("gap.size")).alias("offset")
    )
    size = F.when(F.col("next.what") == "unmet", F.col("size") - F.col("next.size")).otherwise(F.col("size"))
    gaps = seen.where("what = 'open'").select("what", F.col("id"), size.alias("size"), "bin", "offset")
    return written(unmet.union(placed).union(gaps), "packing-leftovers")


def _openers(pieces: DataFrame, capacity: int, number: int) -> Column:
    """Which pieces open a sequence: the longest, about as many as all of ``pieces`` need at least.

    In the first round also all of over half the capacity, as no two of them
    fit together.  Where only some of one length are needed, a hash picks them.
    """
    lengths = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}  # at most ``capacity`` sizes
    need = -(-sum(size * n for size, n in lengths.items()) // capacity)
    whole = capacity + 1
    for size in sorted(lengths, reverse=True):
        if lengths[size] > need and not (number == 0 and 2 * size > capacity):
            # A few more than needed when few are, so that hardly ever none is picked.
            share = min(1.0, max(0, need if need >= 100 or not need else need + 3) / lengths[size])
            picked = F.pmod(F.xxhash64("id", F.lit(number)), F.lit(1 << 30)) < int(share * (1 << 30))
            return (F.col("size") >= whole) | ((F.col("size") == size) & picked)
        whole, need = size, max(0, need - lengths[size])
    return F.col("size") >= whole


def pack(pieces: DataFrame, capacity: int, id_col: str = "id", length: str = "length") -> DataFrame:
    """Rows ``(id, sequence_id, offset)`` for every piece; sequences are filled from 0 without gaps.

    ``id`` must be unique and ``length`` between 1 and ``capacity``.
    """
    all_pieces = pieces.select(F.col(id_col).cast("long").alias("id"), F.col(length).cast("long").alias("size"))
    done = [all_pieces.where(F.col("size") == capacity).select("id", F.col("id").alias("bin"), F.lit(0).cast("long").alias("offset"))]
    waiting = all_pieces.where(F.col("size") < capacity)
    gaps, left, stalled = None, waiting.count(), True
    for number in range(MAX_ROUNDS):
        if not left:
            break
        if stalled:
            opens = _openers(waiting, capacity, number)
            opened = waiting.where(opens)
            done.append(opened.select("id", F.col("id").alias("bin"), F.lit(0).cast("long").alias("offset")))
            new = opened.select((capacity - F.col("size")).alias("size"), F.col("id").alias("bin"))
            gaps = new if gaps is None else gaps.union(new)
            waiting = waiting.where(~opens)
        swept = _sweep(waiting, gaps, capacity)
        matched = _match_leftovers(swept, capacity)
        done += [t.where("what = 'placed'").select("id", "bin", "offset") for t in (swept, matched)]
        waiting = matched.where("what = 'unmet'").select("id", "size")
        gaps = swept.where("what = 'rest'").select("size", "bin").union(matched.where("what = 'open' AND size > 0").select("size", "bin"))
        before, left = left, waiting.count()
        stalled = before - left <= STALLED * before or gaps.isEmpty()
    else:
        raise RuntimeError(f"{left} pieces are still unplaced after {MAX_ROUNDS} rounds")
    placed = done[0]
    for more in done[1:]:
        placed = placed.union(more)
    return placed.select("id", F.col("bin").alias("sequence_id"), "offset")
