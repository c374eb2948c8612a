"""Shards of bounded size by extendible hashing.

Rows are addressed by the leading bits of a hash of their key.  All rows
start in one bucket; a bucket over the byte limit is split on the next bit,
any other is left alone, until every bucket fits.  The directory maps hash
prefixes to buckets and is built eight bits at a time from sums per prefix,
so its tables grow with the number of shards, not of rows.

A row that is over the limit by itself gets a shard of its own.  Rows with
equal keys cannot be split, so the key should be unique.  Null texts have no
bytes; rows with a null key are hashed like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.storage import written

BITS_PER_STEP = 8
HASH_BITS = 64


def _prefix(value: Column, bits: int) -> Column:
    return F.shiftrightunsigned(value, HASH_BITS - bits)


def build_directory(rows: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Directory tables ``(slot, depth)``, one per eight further bits.

    ``slot`` is a hash prefix and ``depth`` how many of its bits name the
    bucket; a null depth sends the reader to the next table.  ``rows`` has
    ``hash`` and ``bytes``.
    """
    tables: list[DataFrame] = []
    for bits in range(BITS_PER_STEP, HASH_BITS + 1, BITS_PER_STEP):
        if tables:
            crowded = tables[-1].where("depth IS NULL").select(F.col("slot").alias("_above"))
            rows = rows.join(crowded, _prefix(F.col("hash"), bits - BITS_PER_STEP) == F.col("_above"), "left_semi")
        sums = rows.groupBy(_prefix(F.col("hash"), bits).alias("slot")).agg(F.sum("bytes").alias("bytes"))
        above = F.sequence(F.lit(bits - BITS_PER_STEP + (1 if tables else 0)), F.lit(bits))
        levels = sums.select("slot", "bytes", F.explode(above).alias("depth"))
        # The bucket of ``depth`` bits that a slot belongs to; at most 2 ** BITS_PER_STEP slots share one.
        bucket = F.expr(f"shiftright(slot, {bits} - depth)")
        total = F.sum("bytes").over(Window.partitionBy("depth", bucket))
        fits = F.when(total <= max_bytes, F.col("depth"))
        last = F.lit(HASH_BITS) if bits == HASH_BITS else F.lit(None).cast("int")
        table = levels.select("slot", fits.alias("depth")).groupBy("slot").agg(F.coalesce(F.min("depth"), last).alias("depth"))
        tables.append(written(table, "shard-directory"))
        if tables[-1].where("depth IS NULL").isEmpty():
            break
    return tables


def assign_shards(docs: DataFrame, key: list[Column], max_bytes: int, text: str = "text") -> DataFrame:
    """``docs`` with a ``shard`` column; the texts of one shard take ``max_bytes`` at most.

    A shard is named after its hash prefix in binary (``all`` if one shard
    holds everything), or ``row-`` and a hash for a text over the limit.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    hashed = docs.withColumn("_hash", F.xxhash64(*key))
    rows = written(hashed.select(F.col("_hash").alias("hash"), size.alias("bytes")), "shard-sizes")
    found, depth = hashed, F.lit(None).cast("int")
    for i, table in enumerate(build_directory(rows.where(F.col("bytes") <= max_bytes), max_bytes)):
        slot, at = f"_slot{i}", f"_depth{i}"
        found = found.withColumn(slot, _prefix(F.col("_hash"), BITS_PER_STEP * (i + 1))).join(table.toDF(slot, at), slot, "left")
        depth = F.coalesce(depth, F.col(at))
    prefix = F.substring(F.lpad(F.bin("_hash"), HASH_BITS, "0"), F.lit(1), depth)
    shard = F.when(size > max_bytes, F.concat(F.lit("row-"), F.lower(F.hex("_hash")))).when(depth == 0, "all").otherwise(prefix)
    return found.select(*[F.col(f"`{c}`") for c in docs.columns if c != "shard"], shard.alias("shard"))


def write_shards(docs: DataFrame, path: str) -> None:
    """One Parquet file per shard under ``path``, in folders ``shard=...``."""
    docs.repartition("shard").write.partitionBy("shard").parquet(path)
