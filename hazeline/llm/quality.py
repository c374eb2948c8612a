"""Weakly supervised quality filter.

Each text is measured once; simple rules then vote ``good`` (1) or ``bad``
(-1) or abstain (0).  No rule is trusted outright: expectation-maximisation
over the votes of the whole corpus estimates how often each rule is right,
and a text is kept when the posterior probability that it is good reaches
``keep_at``.  The votes of all texts are first counted per distinct vote
pattern (at most 3 to the number of rules, whatever the size of the corpus),
so the estimation works on that small table.

Null and empty texts have no words and fail the basic checks.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hazeline.llm import words as wd

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
KEEP_AT = 0.5

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_lower", "n_upper", "n_marks", "n_distinct_words"]
_SYMBOLS = wd._table(b"#*$%&|<>")
_MARKS = wd._table(b"!?")
_LOWER = wd._table(bytes(range(97, 123)))
_UPPER = wd._table(bytes(range(65, 91)))


def _counts(text: np.ndarray, keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, how many keys it has and how many of them are distinct."""
    bounds, _ = wd.distinct(text, keys, n)
    return np.bincount(text, minlength=n), np.diff(bounds)


def measure_slice(part: wd.Slice) -> list[np.ndarray]:
    """The measures of every text of a slice, in the order of ``_MEASURES``."""
    data, bounds, n = part.data, part.bounds, len(part.bounds) - 1
    hasher = wd.Hasher(data)
    words = wd.split_words(part, hasher)
    n_words = np.bincount(words.text, minlength=n)
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    word_chars = np.bincount(words.text, chars[words.end] - chars[words.start], minlength=n).astype(np.int64)

    # Lines end at a line feed or at the end of the text; only lines with a word count.
    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    line_start = line_start[line_start < len(data)]
    with_word = np.unique(np.searchsorted(line_start, words.start, "right") - 1)
    start = line_start[with_word]
    text = np.searchsorted(bounds, start, "right") - 1
    end = bounds[text + 1]
    if len(breaks):
        at = np.searchsorted(breaks, start)
        end = np.where(at < len(breaks), np.minimum(end, breaks[np.minimum(at, len(breaks) - 1)]), end)
    n_lines, distinct_lines = _counts(text, hasher(start, end), n)

    keys, first = wd.windows(words, REPEAT_WINDOW)
    owner = words.text[first].astype(np.uint64)
    again = first[wd.repeated(wd.mix(keys + owner * np.uint64(0x9E3779B97F4A7C15)))]
    cover = np.zeros(len(words.text) + 1, np.int32)
    np.add.at(cover, again, 1)
    np.subtract.at(cover, again + REPEAT_WINDOW, 1)
    n_repeat = np.bincount(words.text[np.cumsum(cover)[:-1] > 0], minlength=n)
    distinct_words = _counts(words.text, words.hash, n)[1]
    flags = [wd.per_text(part, table[data]) for table in (_SYMBOLS, _LOWER, _UPPER, _MARKS)]
    return [n_words, word_chars, flags[0], n_lines - distinct_lines, n_repeat, n_lines, *flags[1:], distinct_words]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in _MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    """Counts of words, lines, letters and repeats of each whole text."""
    parts = [measure_slice(part) for part in wd.slices(texts)]
    columns = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(len(_MEASURES))]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], _MEASURES)


def _vote(bad: Column, good: Column | None = None) -> Column:
    vote = F.when(bad, -1)
    return (vote.when(good, 1) if good is not None else vote).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules over the measures: -1 for bad, 1 for good, 0 to abstain.

    Most rules only know one kind of junk and abstain otherwise; their
    silence says nothing.  Only the last one vouches for a text.
    """
    n_words = F.greatest(F.col("n_words"), F.lit(1))
    letters = F.greatest(F.col("n_lower") + F.col("n_upper"), F.lit(1))
    symbols, upper, marks = F.col("n_symbols") / n_words, F.col("n_upper") / letters, F.col("n_marks") / n_words
    length = F.col("word_chars") / n_words
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    repeat = F.col("n_repeat_words") / n_words
    return {
        "symbols": _vote(symbols > 0.1),
        "capitals": _vote(upper > 0.4),
        "shouting": _vote(marks > 0.2),
        "word_length": _vote((length < 2) | (length > 15)),
        "repeated_lines": _vote((F.col("n_dup_lines") / lines > 0.3) & (F.col("n_dup_lines") > 1)),
        "repeated_words": _vote(repeat > 0.15),
        "few_distinct_words": _vote(F.col("n_distinct_words") / n_words < F.when(n_words < 1000, 0.3).otherwise(0.05)),
        "plain_prose": _vote(
            (symbols > 0.25) | (upper > 0.7),
            (symbols < 0.05) & (upper < 0.3) & (marks < 0.1) & (repeat < 0.1) & length.between(2, 15),
        ),
    }


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Log-odds of a good text, and of each rule being right, by expectation-maximisation.

    ``patterns`` has one row of votes per distinct pattern, ``counts`` how
    many texts show it.  Every estimate is smoothed by a few imagined texts,
    so a rule that never votes keeps its first guess of 0.9.
    """
    prior, weights = 0.0, np.full(patterns.shape[1], math.log(0.9 / 0.1))
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-(prior + patterns @ weights)))
        right = (counts[:, None] * np.where(patterns > 0, good[:, None], np.where(patterns < 0, 1 - good[:, None], 0))).sum(0)
        voted = (counts[:, None] * (patterns != 0)).sum(0)
        accuracy = np.clip((right + 9) / (voted + 10), 0.55, 0.995)
        share = np.clip(((counts * good).sum() + 5) / (counts.sum() + 10), 0.05, 0.95)
        step = np.log(accuracy / (1 - accuracy))
        prior = math.log(share / (1 - share))
        if np.abs(step - weights).max() < 1e-9:
            break
        weights = step
    return prior, weights


def measure_texts(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One narrow row of measures per document."""
    return docs.select(F.col(id_col), measures(F.col(text)).alias("_m")).select(id_col, "_m.*")


def judge_quality(measured: DataFrame, keep_at: float = KEEP_AT) -> DataFrame:
    """Adds ``base_failed``, the posterior ``quality`` and ``kept`` to measured documents.

    ``measured`` is read twice, once to count vote patterns and once to
    judge, so pass a written table rather than a plan that scans the texts.
    """
    votes = rule_votes()
    names = list(votes)
    voted = measured.select("*", F.array(*[votes[n].cast("int") for n in names]).alias("_votes"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = voted.groupBy("_votes").count().collect()  # at most 3 ** len(votes) patterns
    patterns = np.array([r["_votes"] for r in rows], float).reshape(len(rows), len(names))
    prior, weights = estimate_accuracies(patterns, np.array([r["count"] for r in rows], float))
    odds = F.lit(float(prior))
    for i, weight in enumerate(weights):
        odds = odds + F.col("_votes")[i] * F.lit(float(weight))
    quality = 1 / (1 + F.exp(-odds))
    return (
        voted.withColumn("base_failed", failed)
        .withColumn("quality", quality)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_at))
        .drop("_votes")
    )
