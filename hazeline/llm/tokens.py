"""Documents as token pieces of bounded length.

A tokenizer whose words never depend on their neighbours is run once per
distinct word and task; texts are then put together from the ids of their
words, found by the words' hashes.  The result equals encoding each whole text.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from hazeline.llm import words as wd

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
MAX_TOKENS = 2048
# Words a task remembers before it starts afresh (about 40 bytes each).
_CACHED_WORDS = 1 << 20
_IS_MARK = np.isin(np.arange(256), list(b".,;:!?%&$#*|()"))
_ENDS_HEAD = np.array([i < 128 and chr(i).isalnum() for i in range(256)])


class WordEncoder:
    """Token ids of texts, from a table of the words met so far: hashes in ascending order, and where each one's ids are."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the tokenizer must mark the ends of words")
        size = self.tokenizer.get_vocab_size()
        self.ends_word = np.fromiter((self.tokenizer.id_to_token(i).endswith(suffix) for i in range(size)), bool, size)
        # Lower-case ASCII words need no normalising and no splitting but at spaces.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _encode_many(self, words: list[str], tokenizer: Tokenizer) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of many words in few calls, and how many each has; every word ends with a token that says so."""
        out = []
        for first in range(0, len(words), 1000):
            some = words[first : first + 1000]
            ids = np.array(tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            out += [(ids, np.diff(ends, prepend=0))] if len(ends) == len(some) else self._encode_each(some)
        return out

    def _encode_each(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(ids, np.array([len(ids)])) for ids in map(self._encode, words)]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Add words to the table."""
        kinds: tuple[list[int], ...] = ([], [], [])
        for i, word in enumerate(words):
            kinds[2 if not word.isalpha() else 0 if word.isascii() else 1].append(i)
        plain, other, mixed = ([words[i] for i in kind] for kind in kinds)
        found = self._encode_many(plain, self.plain) + self._encode_many(other, self.tokenizer) + self._encode_each(mixed)
        order, lengths = np.array(sum(kinds, [])), np.concatenate([n for _, n in found])
        count, first = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        count[order], first[order] = lengths, len(self.ids) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self.words, keys)
        self.words, self.count, self.first = (
            np.insert(old, at, new) for old, new in ((self.words, keys), (self.count, count), (self.first, first))
        )
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])

    def encode(self, part: wd.Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice's texts, each closed by ``END_ID``, and how many each text has."""
        hasher = wd.Hasher(part.data, fold_case=True)
        words = split_marks(part, wd.split_words(part, hasher), hasher)
        keys, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.words) > _CACHED_WORDS:
            self._forget()
        new = ~np.isin(keys, self.words, assume_unique=True)
        if new.any():
            spans = zip(words.start[example[new]].tolist(), words.end[example[new]].tolist())
            chunks = [part.data[a:b].tobytes().decode() for a, b in spans]
            self._learn(keys[new], [c.lower() if c.isascii() else c for c in chunks])
        at = np.searchsorted(self.words, keys)[which]
        count = self.count[at]
        sizes = np.bincount(words.text, count, len(part.bounds) - 1).astype(np.int64) + 1
        out, place = np.full(sizes.sum(), END_ID, "<u4"), np.arange(count.sum())
        known = np.repeat(self.first[at] - (np.cumsum(count) - count), count) + place
        out[place + np.repeat(words.text, count)] = self.ids[known]
        return out, sizes


def cut_pieces(ids: np.ndarray, sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Pieces of at most ``most`` ids of each text: the text's index, the piece's number in it, and its ids as bytes."""
    pieces = -(-sizes // most)
    last = np.cumsum(pieces)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(last[-1]) - np.repeat(last - pieces, pieces)
    start = np.repeat(np.cumsum(sizes) - sizes, pieces) + number * most
    offsets = (np.append(start, len(ids)) * 4).astype(np.int32)
    return owner, number, pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


def split_marks(part: wd.Slice, words: wd.Words, hasher: wd.Hasher) -> wd.Words:
    """Make marks at the end of a word one of their own, as the tokenizer does after ASCII letters and digits."""
    solid = np.maximum.accumulate(np.where(_IS_MARK[part.data], -1, np.arange(len(part.data))))
    cut = np.maximum(solid[words.end - 1] + 1, words.start)
    has = (cut > words.start) & (cut < words.end)
    has &= _ENDS_HEAD[part.data[cut - 1]]
    start = np.insert(words.start, np.flatnonzero(has) + 1, cut[has])
    end = np.insert(words.end, np.flatnonzero(has), cut[has])
    return wd.Words(np.repeat(words.text, has + 1), start, end, hasher(start, end))


def tokenizer_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_pieces(docs: DataFrame, text: str = "text", path: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``docs`` without ``text``, one row per piece: ``piece``, ``start``, ``length`` and ``ids``.

    A document is its token ids and a closing ``END_ID``; only documents
    longer than ``max_tokens`` are cut.  ``ids`` holds unsigned little-endian
    32-bit integers.  Null texts are empty.  ``path`` names the tokenizer file
    (by default in the folder TOKENIZER_DIR), read once and sent to the workers.
    """
    with open(tokenizer_path(path), encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    others = [f for f in docs.schema.fields if f.name not in (text, "piece", "start", "length", "ids")]
    added = [StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One small batch per slice, so that a task holds the ids of one slice only.  The table
        # of words ends with the task: idle workers would keep it beside those of later stages.
        encoder = WordEncoder(spec.value)
        for batch in batches:
            kept = batch.select(list(range(len(others))))
            for part in wd.slices(batch.column(len(others))):
                owner, number, ids = cut_pieces(*encoder.encode(part), max_tokens)
                length = np.diff(np.frombuffer(ids.buffers()[1], np.int32)).astype(np.int64) // 4
                columns = [*kept.take(pa.array(part.first + owner)).columns, pa.array(number, pa.int32()), number * max_tokens, length, ids]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [f.name for f in (*others, *added)])
        encoder = batch = kept = part = owner = number = ids = columns = None
        wd.release_memory()

    quoted = [F.col(f"`{f.name}`") for f in others]
    return docs.select(*quoted, text).mapInArrow(cut, StructType([*others, *added]))
