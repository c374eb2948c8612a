"""Personal data in texts: patterns propose spans, checks confirm them, context settles the rest.

Each kind of data has a pattern.  Its matches (leftmost first, never
overlapping) are confirmed by a checksum or a range where the kind has one:
Luhn for cards, mod 97 for bank accounts, 255 for the parts of an address.
A span's score is that of its kind, raised by telling words close to it, on
either side; spans under ``MIN_SCORE`` are dropped.  Confirmed e-mail and
network addresses, cards and phone numbers pass without context; national ids
and access keys, which look like any other number or word, need it.

Everything is built-in Spark expressions.  Places are code points, ends
exclusive.  Null texts have no spans.  Long texts are looked up by pages and
long lists added up in blocks, so the time grows with the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_SCORE = 0.35
CONTEXT_CHARS = 40
# Code points per page of a text, and entries per block of a list.
PAGE_CHARS = 2048
BLOCK_ENTRIES = 256


class Kind(NamedTuple):
    """A kind of personal data; ``hint`` is text without which the pattern cannot match."""

    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str
    hint: str | None = None


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """Whether an account number in international form passes its check digits."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    number = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    step = lambda rest, c: (rest * F.when(number(c) < 10, 10).otherwise(100) + number(c)) % 97
    return F.length(plain).between(15, 34) & (F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), step) == 1)


# A match can only begin where the run of its first characters begins, or where the last match ended;
# saying so keeps long runs without a match from being tried again at every character.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.9, r"mail|contact", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", lambda v: F.rlike(v, F.lit(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z")), 0.6, r"\bip\b|address|host"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", lambda v: F.length(_digits(v)).between(13, 19) & F.call_function("luhn_check", _digits(v)), 0.8, r"card|visa|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15), 0.7, r"phone|call|\btel|mobile", "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", _mod_97, 0.8, r"iban|account|bank"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: F.lit(True), 0.2, r"\bssn\b|social security|national id|tax id"),
    Kind("access_key", r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+", lambda v: F.rlike(v, F.lit("[0-9]")) & F.rlike(v, F.lit("[A-Za-z]")), 0.2, r"token|secret|password|passwd|api.?key|access.?key"),
]
BASE_KINDS = ("email", "ip", "card", "phone")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used inside other lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pages(text: Column) -> Column:
    """A text cut into pages of ``PAGE_CHARS`` code points: a place in it is found without reading from its start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE_CHARS}}}+"), F.lit(0))


def _cut(pages: Column, start: Column, end: Column) -> Column:
    """The text between two places."""
    page = lambda place: F.floor(place / PAGE_CHARS).cast("int")
    at = lambda place: (place % PAGE_CHARS).cast("int")
    text = lambda number: F.coalesce(F.get(pages, number), F.lit(""))
    within = F.substring(text(page(start)), at(start) + 1, (end - start).cast("int"))
    first = F.substring(text(page(start)), at(start) + 1, F.lit(PAGE_CHARS))
    between = F.when(page(end) - page(start) > 1, F.array_join(F.slice(pages, page(start) + 2, page(end) - page(start) - 1), "")).otherwise("")
    return F.when(page(start) == page(end), within).otherwise(F.concat(first, between, F.substring(text(page(end)), F.lit(1), at(end))))


def _before_each(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of some numbers, what ``combine`` makes of 0 and all numbers before it.

    An aggregate copies what it has gathered at every step, so it only ever gathers a block.
    """
    zero, none = F.lit(0).cast("long"), F.array().cast("array<bigint>")

    def in_blocks(values: Column) -> Column:
        last = F.size(values) - 1
        block = lambda first: F.transform(F.sequence(first, F.least(first + (BLOCK_ENTRIES - 1), last)), lambda i: F.get(values, i))
        return F.transform(F.sequence(F.lit(0), last, F.lit(BLOCK_ENTRIES)), block)

    def along(blocks: Column, totals: Column) -> Column:
        def of_block(block: Column, n: Column) -> Column:
            start = F.struct(F.aggregate(F.slice(totals, F.lit(1), n), zero, combine).alias("at"), none.alias("all"))
            step = lambda acc, x: F.struct(combine(acc["at"], x).alias("at"), F.concat(acc["all"], F.array(acc["at"])).alias("all"))
            return F.aggregate(block, start, step, lambda acc: acc["all"])

        return F.flatten(F.transform(blocks, of_block))

    totals = lambda blocks: F.transform(blocks, lambda block: F.aggregate(block, zero, combine))
    of_blocks = lambda blocks: _once(totals(blocks), lambda sums: along(blocks, sums))
    return _once(values, lambda v: F.when(F.size(v) > 0, _once(in_blocks(v), of_blocks)).otherwise(none))


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their places, added up from the lengths of the matches and of the text between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    pieces = F.filter(pieces, lambda p: p["value"].isNotNull())

    def placed(pieces: Column) -> Column:
        def span(starts: Column) -> Callable[[Column, Column], Column]:
            first = lambda p, i: F.get(starts, i) + p["gap"]
            return lambda p, i: F.struct(first(p, i).alias("start"), (first(p, i) + F.length(p["value"])).alias("end"), p["value"].alias("value"))

        lengths = F.transform(pieces, lambda p: (p["gap"] + F.length(p["value"])).cast("long"))
        return _once(_before_each(lengths, lambda a, b: a + b), lambda starts: F.transform(pieces, span(starts)))

    return _once(pieces, placed)


def find_spans(text: Column) -> Column:
    """An array of ``(kind, start, end, score)``, by kind in the order of ``KINDS``, then by place."""

    def of(kind: Kind, pages: Column) -> Column:
        found = F.filter(_matches(text, kind.pattern), lambda m: kind.check(m["value"]))

        def span(m: Column) -> Column:
            before = _cut(pages, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)), m["start"])
            after = _cut(pages, m["end"], m["end"] + CONTEXT_CHARS)
            around = F.lower(F.concat(before, F.lit("\n"), after))
            score = F.lit(kind.score) + F.when(F.rlike(around, F.lit(kind.context)), CONTEXT_SCORE).otherwise(0.0)
            return F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.least(score, F.lit(1.0)).alias("score"))

        spans = F.filter(F.transform(found, span), lambda s: s["score"] >= MIN_SCORE)
        likely = F.contains(text, F.lit(kind.hint)) if kind.hint else F.rlike(text, F.lit(kind.pattern))
        return F.when(likely, spans).otherwise(none)

    # Most texts have no digit, and only an e-mail address can do without one.
    none = F.array().cast("array<struct<kind: string, start: long, end: long, score: double>>")

    def of_all(pages: Column) -> Column:
        first, *others = [of(kind, pages) for kind in KINDS]
        return F.concat(first, F.when(F.rlike(text, F.lit("[0-9]")), F.concat(*others)).otherwise(none))

    return F.when(F.rlike(text, F.lit("[0-9@]")), _once(_pages(text), of_all)).when(text.isNotNull(), none)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by its first kind in brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def masked(pages: Column, spans: Column, done: Column) -> Column:
        """``done`` is how far the spans before each one reach."""
        mask = lambda s, i: F.concat(_cut(pages, F.get(done, i), s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        parts = F.transform(spans, lambda s, i: F.when(s["start"] >= F.get(done, i), mask(s, i)).otherwise(""))
        return F.concat(F.array_join(parts, ""), _cut(pages, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text).cast("long")))

    reach = lambda spans: _before_each(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    along = lambda pages: _once(ordered, lambda spans: _once(reach(spans), lambda done: masked(pages, spans, done)))
    return F.when(F.size(spans) > 0, _once(_pages(text), along)).otherwise(text)


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by the names of its kinds."""
    found = docs.withColumn("_spans", find_spans(F.col(text)))
    return found.withColumn(text, redact(F.col(text), F.col("_spans"))).drop("_spans")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
