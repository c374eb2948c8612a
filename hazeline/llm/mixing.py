"""Mixing sources to target weights by Poisson replication.

Every document is repeated as often as a Poisson distribution says whose mean
is the repetition rate of its source: target share of the mixture over own
share of the corpus.  The count comes from inverting the distribution at a
number hashed from the seed and the document, so it never changes between
runs or when a task is repeated, and needs no state across documents.  All
copies are then shuffled over the whole output.

A null source is a source of its own; sources without a target are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.storage import written

# A rate above this is drawn as the sum of several equal ones, each exact in doubles.
MAX_RATE = 16.0
_TERMS = 80


def _size(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """Rows ``(source, bytes)``."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.sum(_size(text)).alias("bytes"))


def tempered_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """Target weights that rise with the size of a source to the power ``exponent`` (0: all equal, 1: as they are)."""
    return sizes.select("source", F.pow(F.col("bytes"), F.lit(float(exponent))).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Rows ``(source, draws, sums)``: a document's copies are ``draws`` Poisson counts with cumulative ``sums``.

    The mixture has as many bytes as the sources with a target.
    """
    both = sizes.where("bytes > 0").join(weights.withColumnRenamed("source", "_to"), F.col("source").eqNullSafe(F.col("_to"))).where("weight > 0")
    weight, size = both.agg(F.sum(F.col("weight").cast("double")), F.sum(F.col("bytes").cast("double"))).first()
    rate = F.col("weight") / F.lit(weight) * F.lit(size) / F.col("bytes")
    rates = both.select("source", rate.alias("rate")).withColumn("draws", F.ceil(F.col("rate") / MAX_RATE).cast("int"))
    mean = F.col("rate") / F.col("draws")
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    step = lambda acc, k: F.struct((acc["p"] * mean / k).alias("p"), F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["p"] * mean / k)).alias("sums"))
    return rates.select("source", "rate", "draws", F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), first, step, lambda acc: acc["sums"]).alias("sums"))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5, seed: int = 0,
    source: str = "source", text: str = "text", id_col: str = "doc_id", copy: str = "copy",
) -> DataFrame:
    """The mixture: documents with a ``copy`` number from 1, in random order.

    ``weights(source, weight)`` are target shares of the mixture's bytes;
    without them ``tempered_weights`` of ``exponent`` are used.
    """
    sizes = written(source_sizes(docs, source, text), "source-sizes")
    rates = written(repetition_rates(sizes, tempered_weights(sizes, exponent) if weights is None else weights), "source-rates")
    rates = rates.select(F.col("source").alias("_source"), F.col("draws").alias("_draws"), F.col("sums").alias("_sums"))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != copy]
    known = docs.join(rates, F.col(source).eqNullSafe(F.col("_source")))
    own = [F.col(id_col), F.col(source), F.octet_length(text)]
    uniform = lambda draw: F.shiftrightunsigned(F.xxhash64(F.lit(seed), *own, draw), 11) / F.lit(float(1 << 53))
    uniforms = F.transform(F.sequence(F.lit(1), F.col("_draws")), uniform)
    copies = F.aggregate(uniforms, F.lit(0), lambda n, u: n + F.size(F.filter("_sums", lambda s: s <= u)))
    drawn = known.select(*columns, copies.alias("_copies")).where("_copies > 0")
    out = drawn.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias(copy))
    place = F.xxhash64(F.lit(seed + 1), *own, F.col(copy))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return out.withColumn("_place", place).repartition(parts, "_place").sortWithinPartitions("_place").drop("_place")
