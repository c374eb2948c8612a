"""Documents rearranged for learning to fill in the middle.

A text is cut at two of its line ends into prefix, middle and suffix, and the
parts are written out of order behind markers.  All texts of a slice are moved
in one go: at the first byte of every part a difference array holds by how
much the shift towards the output changes, its running sum is the shift of
every byte, and one numpy scatter fills the output.  Gathering by the same
shifts, found from the markers, gives the text back.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hazeline.llm import words as wd

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = 0, 1, 2
FORMS = ("plain", "psm", "spm")
# The order of the parts (0 prefix, 1 middle, 2 suffix) in each form, each behind its marker.
_ORDER = {PSM: (0, 2, 1), SPM: (2, 0, 1)}
_MARKS = np.frombuffer(PREFIX + MIDDLE + SUFFIX, np.uint8).reshape(3, 3)
_CUT = StructType([
    StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
    StructField("middle_chars", LongType()), StructField("output", StringType()),
])


def marker_places(data: np.ndarray) -> np.ndarray:
    """Where the bytes of a marker begin."""
    if len(data) < 3:
        return np.zeros(0, np.int64)
    open_close = (data[:-2] == ord("<")) & (data[2:] == ord(">"))
    return np.flatnonzero(open_close & np.isin(data[1:-1], _MARKS[:, 1]))


def shifts(size: int, starts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Where each of ``size`` bytes goes when the parts beginning at ``starts`` (ascending) begin at ``targets``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(targets - starts, prepend=0))  # empty parts share their start with the next
    return np.cumsum(change[:size]) + np.arange(size)


def part_targets(sizes: np.ndarray, form: np.ndarray, out_start: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix of each text begin in the output."""
    targets = np.repeat(out_start[:, None], 3, 1)
    for kind, order in _ORDER.items():
        at = form == kind
        ahead = out_start[at] + 3
        for part in order:
            targets[at, part] = ahead
            ahead = ahead + sizes[at, part] + 3
    plain = form == PLAIN
    targets[plain] += np.cumsum(sizes[plain], axis=1) - sizes[plain]
    return targets


def line_ends(part: wd.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ends of all lines of a slice, how many each text has, and how many come before it."""
    lines = part.data == ord("\n")
    last = part.bounds[1:][np.diff(part.bounds) > 0] - 1
    lines[last] = True  # a text's last line needs no line feed
    ends = np.flatnonzero(lines) + 1
    before = np.searchsorted(ends, part.bounds, "right")
    return ends, np.diff(before), before[:-1]


def rearrange(part: wd.Slice, draws: np.ndarray, rate: int, spm_rate: int) -> tuple[np.ndarray, ...]:
    """Output bytes of a slice and per text: its size there, lines, form, and characters of prefix and middle.

    ``draws`` holds four random numbers per text: two choose the cuts, one whether to cut, one the form.
    """
    ends, n, before = line_ends(part)
    size = np.diff(part.bounds)
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    ends = np.append(ends, 0)
    cut = np.where(cuts > 0, ends[np.maximum(before[:, None] + cuts - 1, 0)], part.bounds[:-1, None])
    marked = np.zeros(len(size), bool)
    marked[np.searchsorted(part.bounds, _within(part, marker_places(part.data)), "right") - 1] = True
    form = np.where((size == 0) | marked | (draws[:, 2] % 100 >= rate), PLAIN, np.where(draws[:, 3] % 100 < spm_rate, SPM, PSM))
    starts = np.column_stack([part.bounds[:-1], cut])
    sizes = np.diff(np.column_stack([starts, part.bounds[1:]]), axis=1)
    out_size = size + 9 * (form != PLAIN)
    out_start = np.cumsum(out_size) - out_size
    targets = part_targets(sizes, form, out_start)
    out = np.empty(out_size.sum(), np.uint8)
    out[shifts(len(part.data), starts.ravel(), targets.ravel())] = part.data
    moved = form != PLAIN
    for kind in range(3):
        out[(targets[moved, kind] - 3)[:, None] + np.arange(3)] = _MARKS[kind]
    chars = np.append(0, np.cumsum((part.data & 0xC0) != 0x80))
    lengths = np.diff(chars[np.column_stack([starts, part.bounds[1:]])], axis=1)
    return out, out_size, n, form, lengths[:, 0], lengths[:, 1]


def _within(part: wd.Slice, places: np.ndarray) -> np.ndarray:
    """Those markers that do not reach from one text into the next."""
    text = np.searchsorted(part.bounds, places, "right")
    return places[places + 3 <= part.bounds[text]] if len(places) else places


def gather_back(part: wd.Slice, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that ``rearrange`` was given, from its output and the forms alone, and their sizes."""
    moved = form != PLAIN
    places = _within(part, marker_places(part.data))
    text = np.searchsorted(part.bounds, places, "right") - 1
    places = places[moved[text]].reshape(-1, 3)  # three markers in the order of the form
    begin = np.repeat(part.bounds[:-1, None], 3, 1)
    sizes = np.zeros_like(begin)
    sizes[:, 0] = np.diff(part.bounds)
    after = np.column_stack([places[:, 1:], part.bounds[1:][moved]])
    for kind, order in _ORDER.items():
        rows, which = np.flatnonzero(form == kind), (form == kind)[moved]
        for nth, own in enumerate(order):
            begin[rows, own] = places[which, nth] + 3
            sizes[rows, own] = after[which, nth] - begin[rows, own]
    size = sizes.sum(1)
    starts = np.cumsum(sizes.ravel()) - sizes.ravel()
    return part.data[shifts(size.sum(), starts, begin.ravel())], size


def _strings(pieces: list[np.ndarray], sizes: list[np.ndarray]) -> pa.Array:
    """A string column from bytes and the sizes of its texts."""
    size = np.concatenate([np.zeros(1, np.int64), *sizes])
    data = pieces[0] if len(pieces) == 1 else np.concatenate([np.zeros(0, np.uint8), *pieces])
    return pa.Array.from_buffers(pa.large_string(), len(size) - 1, [None, pa.py_buffer(np.cumsum(size)), pa.py_buffer(data)]).cast(pa.string())


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text: str = "text", seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """``docs`` with ``text`` replaced by ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Of the texts, ``rate`` percent are cut between their ``n`` lines, and
    ``spm_rate`` percent of those are written suffix first.  The choice hangs on
    the seed and the id alone, so repeated rows come out equal and a null id is
    an id like any other.  Empty and null texts, and texts that hold a marker,
    stay ``plain`` and have no ``prefix_chars`` and ``middle_chars``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])

    @F.arrow_udf(_CUT)
    def cut(texts: pa.Array, drawn: pa.Array) -> pa.Array:
        drawn = drawn.flatten().to_numpy().reshape(-1, 4)
        done = [rearrange(part, drawn[part.first : part.first + len(part.bounds) - 1], rate, spm_rate) for part in wd.slices(texts)]
        n, form, prefix, middle = (np.concatenate([np.zeros(0, np.int64), *(d[i] for d in done)]) for i in range(2, 6))
        plain = form == PLAIN
        columns = [n, np.array(FORMS, object)[form], pa.array(prefix, mask=plain), pa.array(middle, mask=plain)]
        output = _strings([d[0] for d in done], [d[1] for d in done])
        return pa.StructArray.from_arrays([*(pa.array(c, f) for c, f in zip(columns[:2], (pa.int64(), pa.string()))), *columns[2:], output], _CUT.names)

    others = [c for c in docs.columns if c.lower() != text.lower() and c.lower() not in _CUT.names]
    quoted = [F.col(f"`{c}`") for c in others]
    return docs.select(*quoted, cut(F.col(text), draws).alias("_cut")).select(*quoted, "_cut.*")


@F.arrow_udf(StringType())
def _restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    kinds = {name: kind for kind, name in enumerate(FORMS)}
    form = np.array([kinds[f] for f in forms.to_pylist()], np.int64)
    done = [gather_back(part, form[part.first : part.first + len(part.bounds) - 1]) for part in wd.slices(outputs)]
    return _strings([d[0] for d in done], [d[1] for d in done])


def restore_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output`` (an empty one for null)."""
    return _restored(output, form)
