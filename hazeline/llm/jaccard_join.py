"""Exact similarity join of documents on the Jaccard index of their word shingles.

A grouped prefix join.  The shingles of every document are put in one global
order, rare ones first; two sets as similar as asked must then share a
shingle among the first few of each (their prefixes).

1. Documents with equal sets are one *class*; only classes are compared.
2. Classes with identical prefixes and set size form one *group*.
3. Groups sharing a prefix shingle are candidates.  Their sizes, the places
   of the shared shingle and a parity map of each set (two maps differ in no
   more bits than the sets do in shingles) rule most pairs out.
4. The pairs left are expanded to members and verified on whole sets.

Links only matter between documents that are not connected yet.  So each
shingle's groups, and each group's members, are first compared with one
leader; after that only pairs still in different components are expanded.
A large group of near copies thus costs about one comparison per copy.

No pair above the threshold is lost: the order, the leaders and the list of
common shingles only decide how much work is done.  Documents without words
(null and empty texts too) have an empty set and are linked with nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm import words as wd
from hazeline.llm.components import connected_components
from hazeline.llm.storage import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 90
# Shingles in this many documents or more go to the end of the order, the most
# frequent last.  Tasks get at most MAX_COMMON of them (16 bytes each); any
# others keep their place among the rare ones, which costs time, not results.
COMMON_DOCS = 48
MAX_COMMON = 1 << 20
# Bits of the parity map of a set of up to 1,024 shingles; larger sets get twice as many, and so on.
MAP_BITS = 512
_COUNT_KEYS = 1 << 22
_EXACT_BELOW = np.uint64(1 << 60)


def shingle_sets(part: wd.Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text and where each text's begin; short texts are one shingle."""
    words = wd.split_words(part, wd.Hasher(part.data, fold_case=True))
    n = len(part.bounds) - 1
    keys, first = wd.windows(words, size)
    owner = words.text[first]
    for length in range(1, size):
        count = np.bincount(words.text, minlength=n)
        short, at = wd.windows(words, length)
        whole = count[words.text[at]] == length
        keys = np.concatenate([keys, wd.mix(short[whole] + np.uint64(length))])
        owner = np.concatenate([owner, words.text[at[whole]]])
    order = np.argsort(owner, kind="stable") if size > 1 else slice(None)
    return wd.distinct(owner[order], keys[order], n)


def _count_shingles(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the shingles of a partition: those seen again, and a sixteenth of all others."""

    def tally(keys: np.ndarray) -> pa.RecordBatch:
        keys.sort()
        first, again = np.ones(len(keys), bool), np.zeros(len(keys), bool)
        np.not_equal(keys[1:], keys[:-1], out=first[1:])
        again[:-1] = ~first[1:]
        at = np.flatnonzero(first & (again | (keys < _EXACT_BELOW)))
        n = np.searchsorted(keys, keys[at], "right") - at
        return pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)), pa.array(n)], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled = np.empty(_COUNT_KEYS, np.uint64), 0  # one block, sorted in place
        for batch in batches:
            for part in wd.slices(batch.column(0)):
                keys = shingle_sets(part, size)[1]
                while len(keys):
                    some = keys[: _COUNT_KEYS - filled]
                    held[filled : filled + len(some)] = some
                    filled, keys = filled + len(some), keys[len(some) :]
                    if filled == _COUNT_KEYS:
                        yield tally(held)
                        filled = 0
        if filled:
            yield tally(held[:filled])
        held = keys = part = None
        wd.release_memory()

    return run


def common_shingles(docs: DataFrame, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in ascending order of value, and the rank of each by frequency."""
    counted = docs.select(text).mapInArrow(_count_shingles(size), "shingle long, n long")
    rows = (
        counted.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_DOCS)
        .orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).toPandas()
    )
    shingle = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], (len(rows) - order).astype(np.int64)


def _prefix_length(n: int, percent: int) -> int:
    return n - (n * percent + 99) // 100 + 1


def _parity_maps(shingles: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set, which slots hold an odd number of its shingles; and where each map's integers begin."""
    bits = MAP_BITS << np.ceil(np.log2(np.maximum(1, n / (2 * MAP_BITS)))).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(bits)])
    slot = np.repeat(first[:-1], n) + ((shingles >> np.uint64(20)).astype(np.int64) & (np.repeat(bits, n) - 1))
    odd = np.bincount(slot, minlength=first[-1]) & 1
    return first // 64, np.packbits(odd.astype(np.uint8)).view(np.int64)


def _keys(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 128-bit key of each set of shingles."""
    sums = np.zeros((2, len(shingles) + 1), np.uint64)
    np.cumsum(wd.mix(shingles + np.uint64(1)), out=sums[0, 1:])
    np.cumsum(wd.mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1, 1:])
    code = np.ascontiguousarray((sums[:, bounds[1:]] - sums[:, bounds[:-1]]).T)
    return pa.array([x.tobytes() for x in code], pa.binary())


def _set_rows(size: int, percent: int, common, whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of (id, set size, set key, prefix key, prefix, parity map), or of (set key, whole set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for part in wd.slices(texts):
                bounds, keys = shingle_sets(part, size)
                n = np.diff(bounds)
                set_key = _keys(keys, bounds)
                if whole:
                    sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(keys.view(np.int64)))
                    yield pa.RecordBatch.from_arrays([set_key, sets], ["set_key", "shingles"])
                    continue
                shingle, rank = common.value
                prefixes, at = [], [0]
                longs, maps = _parity_maps(keys, n)
                place = np.searchsorted(shingle, keys) if len(shingle) else np.zeros(len(keys), np.int64)
                known = shingle[np.minimum(place, len(shingle) - 1)] == keys if len(shingle) else np.zeros(len(keys), bool)
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    if b > a:
                        most = _prefix_length(b - a, percent)
                        rare = keys[a:b][~known[a:b]][:most]
                        if len(rare) < most:
                            own = np.flatnonzero(known[a:b]) + a
                            rare = np.concatenate([rare, keys[own[np.argsort(rank[place[own]])[: most - len(rare)]]]])
                        prefixes.append(rare)
                    at.append(at[-1] + (len(prefixes[-1]) if b > a else 0))
                flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(part.first, len(n)),
                        pa.array(n.astype(np.int64)),
                        set_key,
                        _keys(flat, np.array(at)),
                        pa.ListArray.from_arrays(pa.array(np.array(at, np.int32)), pa.array(flat.view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(longs.astype(np.int32)), pa.array(maps)),
                    ],
                    ["id", "n", "set_key", "prefix_key", "prefix", "map"],
                )
            part = keys = flat = prefixes = maps = None
            wd.release_memory()

    return run


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two sets may be similar enough by their sizes and parity maps."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    least = F.least(F.size(f"{a}.map"), F.size(f"{b}.map"))

    def folded(side: str, i: Column) -> Column:
        """A map of twice the length says the same as a shorter one once its halves are combined."""
        whole = F.col(f"{side}.map")
        return F.when(F.size(whole) == least, F.get(whole, i)).otherwise(F.get(whole, i).bitwiseXOR(F.get(whole, i + least)))

    step = lambda total, i: total + F.bit_count(folded(a, i).bitwiseXOR(folded(b, i)))
    differ = F.aggregate(F.sequence(F.lit(0), least - 1), F.lit(0), step)
    sizes = 100 * F.least(na, nb) >= percent * F.greatest(na, nb)
    # Sets of like size have maps of equal length or one twice the other; for laxer thresholds others stay in.
    comparable = F.greatest(F.size(f"{a}.map"), F.size(f"{b}.map")) <= 2 * least
    return sizes & F.when(comparable, differ <= na + nb - 2 * _least_shared(na, nb, percent)).otherwise(True)


def _least_shared(na: Column, nb: Column, percent: int) -> Column:
    return F.ceil((na + nb) * percent / F.lit(100 + percent) - F.lit(1e-9))


def _reach(na: Column, at_a: Column, nb: Column, at_b: Column, percent: int) -> Column:
    """Whether sets whose first shared shingle is at these places of their prefixes may be similar enough."""
    fits = 100 * F.least(na, nb) >= percent * F.greatest(na, nb)
    return fits & (F.least(na - at_a, nb - at_b) >= _least_shared(na, nb, percent))


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, text: str, id_col: str, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose whole sets are similar enough."""
    sides = classes.select("set_key", F.struct("n", "map").alias("s"))
    left, right = sides.toDF("a", "_a"), sides.toDF("b", "_b")
    pairs = written(pairs.distinct().join(left, "a").join(right, "b").where(_alike("_a", "_b", percent)).select("a", "b"), "candidate-pairs")
    keys = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    # A map of the needed documents' hashed ids, 1 MB at any size, spares the other
    # texts the work; what it lets through in error is dropped by the joins below.
    slots = 1 << 20
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(slots))
    needed = keys.join(classes.select("set_key", "lead"), "set_key").select(slot("lead").alias("s"))
    chosen = np.zeros(slots, bool)
    chosen[needed.distinct().toPandas()["s"].to_numpy(np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(chosen)
    pick = _set_rows(size, percent, None, True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = shared.value[batch.column(0).to_numpy(zero_copy_only=False)]
            yield from pick([batch.filter(pa.array(wanted)).select([1, 2])])

    sets = docs.select(slot(id_col).alias("slot"), F.col(id_col), F.col(text)).mapInArrow(run, "set_key binary, shingles array<long>")
    # Copies pass the map too; one row per set keeps the joins below from pairing every copy with every other.
    sets = written(sets.dropDuplicates(["set_key"]), "candidate-sets")
    shared_size = F.size(F.array_intersect("x", "y"))
    similar = 100 * shared_size >= percent * (F.size("x") + F.size("y") - shared_size)
    return written(pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").where(similar).select("a", "b"), "verified-links")


def similar_documents(
    docs: DataFrame, text: str = "text", id_col: str = "doc_id", size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Per document its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Documents link when 100 * |intersection| >= percent * |union| of their
    sets of ``size``-word shingles (ASCII letters folded to lower case).
    Repeated ids are allowed; each row is a document of its own.
    """
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(common_shingles(docs, text, size))
    kind = docs.schema[id_col].dataType.simpleString()
    sets = docs.select(id_col, text).mapInArrow(
        _set_rows(size, percent, common, False), f"id {kind}, n long, set_key binary, prefix_key binary, prefix array<long>, map array<long>"
    )
    sets = written(sets, "shingle-sets")
    filled = sets.where("n > 0")
    classes = written(
        filled.groupBy("set_key").agg(F.min("id").alias("lead"), F.first("n").alias("n"), F.first("prefix_key").alias("prefix_key"), F.first("map").alias("map")),
        "set-classes",
    )
    grouped = filled.groupBy("n", "prefix_key").agg(F.min("set_key").alias("first"), F.max("set_key").alias("last"), F.first("prefix").alias("prefix"))
    groups = written(grouped.withColumn("gid", F.monotonically_increasing_id()), "prefix-groups")
    crowd = groups.where("first != last").select("n", "prefix_key", "gid", "first")
    members = written(classes.join(crowd, ["n", "prefix_key"]).select("gid", "first", "set_key"), "group-members")

    entries = groups.select("gid", "n", F.posexplode("prefix").alias("pos", "shingle"))
    tops = entries.groupBy("shingle").agg(F.count("*").alias("c"), F.min(F.struct("pos", "gid", "n")).alias("top")).where("c > 1")
    shared = written(entries.join(tops.select("shingle", "top"), "shingle"), "shared-shingles")

    # First everything against one leader: of each shingle's groups, and of each group's members.
    names = groups.select("gid", "first")
    reach = _reach(F.col("n"), F.col("pos"), F.col("top.n"), F.col("top.pos"), percent)
    stars = shared.where((F.col("gid") != F.col("top.gid")) & reach).select("gid", F.col("top.gid").alias("leader")).distinct()
    stars = stars.join(names, "gid").withColumnRenamed("first", "a").join(names.toDF("leader", "b"), "leader").select("a", "b")
    stars = stars.union(members.where("first != set_key").select("first", "set_key"))
    verify = lambda pairs: _verified(pairs, docs, classes, text, id_col, size, percent)
    links = verify(stars)
    labels = written(connected_components(links), "first-components")

    # Then the pairs that may still join two components: by groups first, expanded to members after.
    everyone = members.select("gid", "set_key").union(groups.where("first = last").select("gid", "first"))
    everyone = written(
        everyone.join(labels.toDF("set_key", "component"), "set_key", "left").select("gid", "set_key", F.coalesce("component", "set_key").alias("label")),
        "labelled-classes",
    )
    spread = everyone.groupBy("gid").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    settled = shared.select("gid", "n", "pos", "shingle").join(spread, "gid")
    unsettled = settled.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l != h").select("shingle")
    left = written(settled.join(unsettled, "shingle"), "open-shingles")
    a, b = left.alias("a"), left.alias("b")
    still_open = (F.col("a.low") != F.col("b.low")) | (F.col("a.low") != F.col("a.high")) | (F.col("b.low") != F.col("b.high"))
    near = _reach(F.col("a.n"), F.col("a.pos"), F.col("b.n"), F.col("b.pos"), percent)
    rest = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.gid") < F.col("b.gid")) & still_open & near)
    rest = rest.select(F.col("a.gid").alias("ga"), F.col("b.gid").alias("gb")).distinct()
    rest = rest.union(spread.where("low != high").select("gid", "gid"))
    expanded = rest.join(everyone.toDF("ga", "a", "la"), "ga").join(everyone.toDF("gb", "b", "lb"), "gb").where("la != lb")
    more = verify(expanded.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))

    final = connected_components(links.union(more))
    keyed = sets.select("id", "n", "set_key").join(final, F.col("set_key") == F.col("node"), "left").select("id", "n", F.coalesce("component", "set_key").alias("c"))
    keyed = written(keyed, "document-components")
    least = keyed.where("n > 0").groupBy("c").agg(F.min("id").alias("component_id"))
    empty = keyed.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return keyed.where("n > 0").join(least, "c").select("id", "n", "component_id").union(empty).toDF(id_col, "n_shingles", "component_id")
