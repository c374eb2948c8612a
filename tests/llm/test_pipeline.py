"""Every stage of the corpus pipeline on small made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ["a.b", "_row", "copy", "other_columns", "component_id", "id", "tick`ed"]
WORDS = {"en": "the and with this that from have".split(), "de": "der und ich nicht ein mit haben".split()}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        lang = "de" if i % 3 == 0 else "en"
        rows.append((i, " ".join(f"{rng.choice(WORDS[lang])}" for _ in range(40)), lang, "web" if i % 2 else "book"))
    rows += [(100, rows[1][1], "en", "web"), (1, rows[1][1], "en", "web"), (101, rows[2][1] + " more", None, None)]
    rows += [(102, None, "en", "web"), (103, "", None, "book"), (None, "the and with me@mail.example.org and that", "en", "web")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    known = F.coalesce(F.col("doc_id"), F.lit(-1))
    return table.select("*", *[(known * 10 + i).alias(name) for i, name in enumerate(NAMES)])


def others_untouched(row) -> bool:
    known = -1 if row["doc_id"] is None else row["doc_id"]
    return all(row[name] == known * 10 + i for i, name in enumerate(NAMES))


def test_stages_keep_columns_and_take_effect(spark, docs):
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        rows = out.collect()
        assert out.columns == docs.columns and rows and all(map(others_untouched, rows))
        ids[name] = [r.doc_id for r in rows]
        if name == "personal data":
            assert [r.text for r in rows if r.doc_id is None] == ["the and with [EMAIL] and that"]
    everyone = [r.doc_id for r in docs.collect()]
    key = lambda x: -1 if x is None else x
    assert sorted(ids["language"], key=key) == sorted((i for i in everyone if i not in (102, 103)), key=key)
    assert sorted(ids["similar documents"], key=key) == sorted((i for i in {*everyone} if i not in (100, 101)), key=key)
    assert sorted(ids["personal data"], key=key) == sorted(everyone, key=key)


@pytest.mark.parametrize("empty", [False, True])
def test_the_whole_pipeline_packs_what_it_keeps(spark, docs, tmp_path, empty):
    (docs.limit(0) if empty else docs).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(rows) != empty and {100, 101, 102, 103}.isdisjoint({r.doc_id for r in rows})
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        filled[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 for n in filled.values())
