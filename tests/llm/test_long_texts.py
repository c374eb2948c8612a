"""Long and odd texts against plain Python. All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazeline.llm import language, personal_data


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
}


def made_up_text(n: int) -> str:
    rng = random.Random(n)
    parts = ["me@mail.example.org", "10.0.0.7", "10.0.0.999", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (407) 555-7710", "+12", "é😀", "word", "a" * 90, "@", "\n"]
    return " ".join(rng.choices(parts, k=n))


def test_personal_data_in_long_texts_equals_a_plain_search(spark):
    texts = dict(enumerate([None, "", "@", "7", *(made_up_text(n) for n in (5, 255, 256, 257, 3000))]))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").select("doc_id", personal_data.find_spans(F.col("text")).alias("s")).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        want = [(kind, m.start(), m.end()) for kind, (pattern, check) in PLAIN.items() for m in re.finditer(pattern, text) if check(m[0])]
        assert [(s.kind, s.start, s.end) for s in r.s or [] if s.kind in PLAIN] == want


def test_masking_replaces_runs_of_overlapping_spans(spark):
    text = "".join(chr(97 + i % 26) for i in range(9000))
    spans = [("a", i, i + 5) for i in range(0, 4000, 8)] + [("b", 3, 7), ("b", 5000, 8000), ("c", 6000, 6001), ("c", 8990, 9000)]
    want, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            want += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    row = spark.createDataFrame([(text, spans)], "text string, spans array<struct<kind: string, start: long, end: long>>")
    assert row.select(personal_data.redact(F.col("text"), F.col("spans"))).collect()[0][0] == "".join(want) + text[at:]


@pytest.mark.parametrize("length", [0, 1, 6, 7, 8, 9, 15, 400])
def test_ngrams_counted_in_blocks_equal_a_plain_count(monkeypatch, length):
    monkeypatch.setattr(language, "BLOCK_CHARS", 7)
    text = "".join(random.Random(length).choices("abЖ ,1", k=length))
    letters = re.sub("[^a-zж]+", " ", f" {text.lower()} ")
    plain = Counter(letters[i : i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1)) if letters.strip() else Counter()
    plain.pop(" ", None)
    packed = {sum(ord(c) << 21 * (len(g) - 1 - i) for i, c in enumerate(g)): n for g, n in plain.items()}
    grams, counts = language.ngrams(text)
    assert dict(zip(grams.tolist(), counts.tolist())) == packed
