"""Named jobs on text corpora: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the tables ``documents`` (doc_id, text, lang, source),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import fill_middle, html_text, jaccard_join, language, licences, mixing, neighbours, packing, quality, sharding, tokens, vector_copies
from hazeline.llm import personal_data as pii
from hazeline.llm.storage import written
from hazeline.session import work_dir

SHARD_BYTES = 32 << 20


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its counts, whether the basic checks fail, and whether the voting rules keep it."""
    measured = written(quality.measure_texts(read(spark, base_dir, "documents")), "quality-measures")
    return quality.judge_quality(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the size of its set of 3-word shingles and its component of near copies (90 % alike)."""
    return jaccard_join.similar_documents(read(spark, base_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by their id, is never learned from."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the predicted language and its score; a quarter is held out to measure accuracy."""
    docs = read(spark, base_dir, "documents")
    profiles = language.learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.identify(F.col("text"), profiles).alias("_found"))
    return found.select("doc_id", "held_out", "_found.*")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per web page: its main text without menus, adverts, forms and comments, and the text's length."""
    pages = html_text.extract_main_text(read(spark, base_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents: licence, coverage of its wording, place and text."""
    return licences.scan_licences(read(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every 20th vector (by id)."""
    return neighbours.nearest_vectors(read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as token pieces of at most 2048, each with its place in a training sequence."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    pieces = tokens.token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    pieces = written(pieces.withColumn("_id", F.monotonically_increasing_id()), "token-pieces")
    places = packing.pack(pieces, tokens.MAX_TOKENS, "_id").withColumnRenamed("id", "_id")
    return pieces.join(places, "_id").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents as shards of at most 32 MB of text; return each one's shard, read from the files."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    docs = read(spark, base_dir, "documents").select("*", place.alias("_row"))
    path = f"{work_dir(spark, 'shards')}/documents"
    sharding.write_shards(sharding.assign_shards(docs, [F.col("_row")], SHARD_BYTES).drop("_row"), path)
    back = spark.read.schema("doc_id long, text string, shard string").parquet(path)
    return back.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """A training mixture of all sources, weighted by the square root of their sizes, in random order."""
    return mixing.mix_sources(read(spark, base_dir, "documents").select("doc_id", "source", "text"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: counts of addresses, cards and phone numbers, a digest of them, and all spans found."""
    found = read(spark, base_dir, "documents").select("doc_id", pii.find_spans(F.col("text")).alias("_spans"))
    of = lambda *kinds: F.filter("_spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    digest = F.sha2(pii.listed(of(*pii.BASE_KINDS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, pii.listed(F.col("_spans")).alias("spans"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per embedding: how many others of its label are near copies (cosine 0.98), their component, and whether it stays."""
    return vector_copies.near_copies(read(spark, base_dir, "embeddings"))


def fill_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how it is rearranged for filling in the middle, with digests of the result and of the text restored from it."""
    cut = fill_middle.fill_in_middle(read(spark, base_dir, "documents").select("doc_id", "text"))
    restored = fill_middle.restore_text(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
