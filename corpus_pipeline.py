"""Raw documents to packed training sequences, one written table per stage.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but
the last return documents with the columns they got.  ``run`` writes each
stage's result as Parquet in the shared work folder and gives what it reads
back to the next, so a failed stage can start again from its input.

Only the columns of ``USED`` are looked at; all others, whatever their names,
travel along untouched.  Null and empty texts have no language and are dropped
by the first stage; the others keep them.  Rows repeated in id and text are
copies of each other, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import jaccard_join, language, mixing, packing, personal_data, tokens
from hazeline.llm.storage import written

SIMILAR_WORDS = 5
SIMILAR_PERCENT = 80
USED = ("doc_id", "text", "lang", "source", "n_chars")
# Rows sent to a Python worker at once.  Both sides of the pipe hold a batch in full,
# and Spark's default of 10,000 whole texts takes tens of megabytes on each, per task.
BATCH_ROWS = 500

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Send texts to Python ``BATCH_ROWS`` at a time; the session keeps the setting, as the stage's result is computed later."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


def keeps_columns(stage: Stage) -> Stage:
    """Put all columns but those of ``USED`` aside in one struct while a stage works, so that no name clashes with its own."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in USED]
        if not others:
            return stage(spark, docs, sf_dir)
        aside = F.struct(*[F.col(f"`{c.replace('`', '``')}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("other_columns")
        out = stage(spark, docs.select(*[c for c in docs.columns if c in USED], aside), sf_dir)
        return out.select(*[F.col(f"other_columns.c{others.index(c)}").alias(c) if c in others else F.col(c) for c in docs.columns])

    return run_stage


@in_small_batches
@keeps_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no recognisable language; label the others with the language found.

    Without any label there is no language to recognise, and every document with letters stays as it is.
    """
    lettered = docs.where(F.rlike("text", F.lit(r"\p{L}")))
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return lettered
    found = lettered.withColumn("_found", language.identify(F.col("text"), profiles))
    found = found.where((F.col("_found.lang_pred") != language.UNKNOWN) & (F.col("_found.score") > 0))
    return found.withColumn("lang", F.col("_found.lang_pred")).select(*docs.columns)


@in_small_batches
@keeps_columns
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of rows repeated in id and text."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = written(
        jaccard_join.similar_documents(rows, id_col="_row", size=SIMILAR_WORDS, percent=SIMILAR_PERCENT), "similar-groups"
    )
    # The rows to drop are far fewer than those to keep, so only they are joined.
    dropped = groups.where("_row != component_id").select("_row").distinct()
    repeated = groups.where("_row = component_id").groupBy("_row").count().where("count > 1").select("_row")
    if repeated.isEmpty():
        return rows.join(dropped, "_row", "left_anti").select(*docs.columns)
    once = rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return rows.join(dropped.union(repeated), "_row", "left_anti").unionByName(once).select(*docs.columns)


@in_small_batches
@keeps_columns
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the names of its kinds."""
    out = personal_data.redact_documents(docs)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


@in_small_batches
@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that every source has its share of the mixture, in random order."""
    return mixing.mix_sources(docs).select(*docs.columns)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with the training sequence and the place in it that each one fills."""
    pieces = tokens.token_pieces(docs.select("doc_id", "text")).withColumn("_id", F.monotonically_increasing_id())
    pieces = written(pieces, "token-pieces")
    places = packing.pack(pieces, tokens.MAX_TOKENS, "_id").withColumnRenamed("id", "_id")
    return pieces.join(places, "_id").select("sequence_id", "offset", "doc_id", "piece", "start", "length", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
