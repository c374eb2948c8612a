"""Rearranged documents against a plain construction, and restored texts; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from hazeline.llm import fill_middle, words

ODD = [None, "", "\n", "\n\n\n", "one line", "é" * 40 + "\nzweite\n", "has <P> in it\nx\n", "<M>", "<\nP>\n", "a<\nb<S\nc<P\n", "P>\nS>M>\n<<\n", " \n\t\n", "x\r\ny\r\n"]


def expected(doc_id, text, rate, spm_rate) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return doc_id, len(units), "plain", None, None, text
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < spm_rate else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc_id, len(units), form, len(p), len(m), out


@pytest.mark.parametrize(("rate", "spm_rate", "slice_bytes"), [(100, 50, 1 << 20), (60, 30, 40)])
def test_output_and_restored_text(spark, monkeypatch, rate, spm_rate, slice_bytes):
    monkeypatch.setattr(words.slices, "__defaults__", (slice_bytes,))
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices(["ab ", "ü", "\n", "<", ">", "P", "S", "M", "語\n"], k=rng.randint(1, 60))) for _ in range(300)] + ["long line\n" * 30_000]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "no id\nat all\n", None), (4, "one line", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string").repartition(3)
    made = fill_middle.fill_in_middle(docs, rate=rate, spm_rate=spm_rate)
    assert made.columns == ["doc_id", "a.b", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = made.withColumn("back", fill_middle.restore_text(F.col("output"), F.col("form"))).drop("a.b").collect()
    assert sorted(map(str, (tuple(r)[:-1] for r in got))) == sorted(str(expected(i, t, rate, spm_rate)) for i, t, _ in rows)
    assert sorted(r.back for r in got) == sorted(t or "" for _, t, _ in rows)


def test_empty_table(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
