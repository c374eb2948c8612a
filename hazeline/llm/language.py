"""Language identification by rank-order n-gram profiles.

A language is described by its most frequent character n-grams (one to three
characters, ASCII and other letters in lower case, anything between letters
taken as one space), ranked by frequency.  A text gets the language whose
ranks its own most frequent n-grams are least out of place in: every n-gram
costs the distance between its two ranks, or the full profile length where
the language lacks it.

Texts that are null or have no letter get ``und`` and score 0.  Ties go to
the first language by name.  Every label is learned, however rare; the
profiles take some kilobytes per language on each worker.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.words import release_memory, worker_store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROFILE_SIZE = 300
# Characters of a text whose n-grams are counted at once.
BLOCK_CHARS = 1 << 17
# Texts of one language whose counts a task merges at once, and the n-grams it holds per language.
MERGED_TEXTS = 50
HELD_NGRAMS = 1 << 17
# Labelled texts read per language at most, picked by the hash of their id.
SAMPLE_PER_LANGUAGE = 2000
UNKNOWN = "und"


class Profiles(NamedTuple):
    """The n-grams of any profile in ascending order, and each one's rank per language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def _letters() -> np.ndarray:
    """Which code points are letters."""
    store = worker_store()
    if "letters" not in store:
        store["letters"] = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return store["letters"]


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a whole text, each packed into an integer, and how often each occurs."""
    if not text:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    codes = np.where(letter, codes, np.uint32(32))[keep]
    if len(codes) < 2:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return summed([_ngrams_of_block(codes[i : i + BLOCK_CHARS + 2].astype(np.uint64)) for i in range(0, len(codes), BLOCK_CHARS)])


def _ngrams_of_block(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that begin in a block; it is followed by the two characters that its last ones reach into."""
    shift = np.uint64(21)
    pairs = (codes[:-1] << shift) | codes[1:]
    single = codes[:BLOCK_CHARS]
    grams = np.concatenate([single[single != 32], pairs[:BLOCK_CHARS], (pairs[:-1] << shift) | codes[2:]])
    grams.sort()
    at = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
    return grams[at], np.diff(np.append(at, len(grams)))


def summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several counts of n-grams as one, in ascending order."""
    if len(counts) == 1:
        return counts[0]
    grams, at = np.unique(np.concatenate([g for g, _ in counts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in counts]), len(grams)).astype(np.int64)


def top_ngrams(text: str | None, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, equal ones in the order of their characters."""
    grams, counts = ngrams(text)
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        likely = counts >= least
        grams, counts = grams[likely], counts[likely]
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of a partition's labelled texts, summed per language."""
    held: dict[str, list] = {}

    def total(lang: str) -> pa.RecordBatch:
        grams, n = summed(held[lang])
        held[lang] = []
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held.setdefault(lang, []).append(ngrams(text.as_py()))
            if len(held[lang]) > MERGED_TEXTS:
                held[lang] = [summed(held[lang])]
                if len(held[lang][0][0]) > HELD_NGRAMS:
                    yield total(lang)
    for lang in held:
        if held[lang]:
            yield total(lang)
    release_memory()


def learn_profiles(
    labelled: DataFrame, text: str = "text", lang: str = "lang", id_col: str = "doc_id",
    size: int = PROFILE_SIZE, per_language: int = SAMPLE_PER_LANGUAGE,
) -> Profiles:
    """Profiles of every language with a label, from about ``per_language`` of its texts (all, if fewer).

    Texts are picked by the hash of their id, so the same ones are picked again.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[lang]: r["count"] for r in known.groupBy(lang).count().collect()}
    if not sizes:
        return Profiles([], np.zeros(0, np.uint64), np.zeros((0, 0), np.int32))
    share = F.element_at(F.map_from_arrays(F.lit(list(sizes)), F.lit([per_language / n for n in sizes.values()])), F.col(lang))
    sample = known.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)) < share * (1 << 20))
    counted = sample.select(lang, text).mapInArrow(_count_by_language, "lang string, gram long, n long")
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(first))
    rows: pd.DataFrame = top.where(F.col("rank") <= size).select("lang", "gram", "rank").toPandas()
    languages = sorted(rows["lang"].unique())
    grams = np.unique(rows["gram"].to_numpy(np.int64).view(np.uint64))
    ranks = np.full((len(grams), len(languages)), -1, np.int32)
    at = np.searchsorted(grams, rows["gram"].to_numpy(np.int64).view(np.uint64))
    ranks[at, [languages.index(x) for x in rows["lang"]]] = rows["rank"].to_numpy() - 1
    return Profiles(languages, grams, ranks)


def nearest_language(text: str | None, profiles: Profiles, size: int) -> tuple[str, float]:
    """The language least out of place, and how near it is (1: every n-gram at its own rank, 0: none known)."""
    own = top_ngrams(text, size)
    if not len(own) or not profiles.languages:
        return UNKNOWN, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    ranks = np.where((profiles.grams[at] == own)[:, None], profiles.ranks[at], -1)
    cost = np.where(ranks < 0, size, np.minimum(np.abs(ranks - np.arange(len(own))[:, None]), size)).sum(0)
    best = int(np.argmin(cost))
    return profiles.languages[best], float(1 - cost[best] / (size * len(own)))


def identify(text: Column, profiles: Profiles, size: int = PROFILE_SIZE) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text."""

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def run(texts: pa.Array) -> pa.Array:
        found = [nearest_language(t.as_py(), profiles, size) for t in texts]
        release_memory()
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return run(text)
