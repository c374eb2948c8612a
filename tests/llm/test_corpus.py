"""The text-corpus operators against brute force, round trips and planted cases on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hazeline.llm import html_text, jaccard_join, language, licences, mixing, neighbours, packing, personal_data, quality, sharding, tokens
from hazeline.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "Two words", "é" * 50, "a\x1cb c", "same line\nsame line\n\nsame line", "x " * 3000, "!!! ??? ###"]


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeflmnorst", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 120))) for _ in range(n)]
    for i in range(0, n, 4):  # near copies, with a word or more replaced
        words = texts[i // 8].split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "extra") for i, t in enumerate(ODD_TEXTS + made_up_texts(160))]
    return spark.createDataFrame([*rows, (None, "no id at all here", "s1", None)], "doc_id long, text string, source string, n string").repartition(3)


def shingles(text: str | None, size: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(docs, size, percent):
    rows = [(r.doc_id, shingles(r.text, size)) for r in docs.collect()]
    root = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if root[i] != root[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for (doc_id, _), r in zip(rows, root):
        least[r] = min((x for x in (least.get(r), doc_id) if x is not None), default=None)
    want = Counter((doc_id, len(s), least[r]) for (doc_id, s), r in zip(rows, root))
    assert Counter(map(tuple, jaccard_join.similar_documents(docs, size=size, percent=percent).collect())) == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_measures_equal_a_plain_count(docs):
    def plain(text):
        text = text or ""
        words, seen, repeated_lines = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                repeated_lines += line in seen
                seen.add(line)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        n = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if n[run] > 1 for k in range(5)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)

    got = quality.measure_texts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, got.collect())) == Counter((r.doc_id, *plain(r.text)) for r in docs.collect())


def test_voting_drops_junk_and_keeps_prose(spark):
    prose = [(i, t.capitalize() + ". More words of plain text follow here to the end of it.") for i, t in enumerate(made_up_texts(80))]
    junk = [(1000 + i, " ".join(f"{w.upper()}!! | ###" for w in t.split()[:40])) for i, t in enumerate(made_up_texts(12))]
    judged = quality.judge_quality(quality.measure_texts(spark.createDataFrame([*prose, *junk], "doc_id long, text string")))
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert kept == {i for i, _ in prose}


def test_languages_of_unseen_texts(spark):
    words = {"aa": "the and ing tion with", "bb": "der und ich ung nicht", "cc": "que los ción para ñan"}
    rng = random.Random(1)
    text = lambda lang: " ".join(rng.choices(words[lang].split(), k=12))
    learned = [(i, text(lang), lang) for i, lang in enumerate(list(words) * 20)] + [(900, None, "aa"), (901, "12 34", None)]
    profiles = language.learn_profiles(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    asked = [(text(lang), lang) for lang in list(words) * 10] + [(None, "und"), ("", "und"), ("12 !?", "und")]
    found = spark.createDataFrame(asked, "text string, want string").select("want", language.identify(F.col("text"), profiles).alias("f")).collect()
    assert all(r.f.lang_pred == r.want and 0 <= r.f.score <= 1 for r in found)


def test_main_text_leaves_out_everything_else(spark):
    body = "<p>First &amp; best\n paragraph of the story.</p><p><b>Second <a href='/x'>linked</a> part<br>goes on.<p>Third."
    page = ("<html><head><title>T</title></head><body><header>Site</header><nav><a href='/'>Home</a></nav><div class='cookie-notice'>Accept?</div>"
            "<div class='post-{n}'><h1>Title</h1>{body}<form>Mail <input></form><script>if (a<b) '</p>'</script></div>"
            "<div class='comments'><p>A reader's very long comment, much longer than the story itself is, on and on.</p></div><aside>Side</aside><footer>&copy;</footer>")
    rows = [(i, "http://a.example/x", page.format(n=i, body=body)) for i in range(5)] + [(9, None, None), (10, "http://b.example", ""), (11, "x", "plain <b>words")]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = "Title\nFirst & best paragraph of the story.\nSecond linked part goes on.\nThird."
    assert got == {i: story for i in range(5)} | {9: "", 10: "", 11: "plain words"}


def test_licence_notices_are_found_where_they_stand(spark):
    mit = "Released under the MIT License."
    text = f"some words before it the and. {mit}\n{mit} Then more. This work is licensed under the GNU General Public License, version 3."
    rows = licences.scan_licences(spark.createDataFrame([(1, text), (2, "the license of a driver"), (3, None), (4, "")], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.licence, r.notice) for r in rows] == [
        (1, "MIT", mit[:-1]), (1, "MIT", mit[:-1]), (1, "GPL-3.0", "This work is licensed under the GNU General Public License, version 3")]
    assert all(text[r.start : r.end] == r.notice for r in rows)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 16)).round(3)
    vectors[50:90] = vectors[50]  # equal vectors: ties go to smaller ids
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [float("inf")] + [1.0] * 15)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = defaultdict(dict)
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5, bound=4.0).collect():
        got[r.query_id][r["rank"]] = r.vec_id
    for q in range(0, 300, 10):
        score = (vectors * vectors[q]).sum(1).round(9)
        want = [i for i in np.lexsort((np.arange(300), -score)).tolist() if i != q][:5]
        assert [got[q][k] for k in range(1, 6)] == want


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(docs):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    pieces = tokens.token_pieces(docs.select("doc_id", "text"), max_tokens=64).withColumn("id", F.monotonically_increasing_id()).cache()
    back = defaultdict(dict)
    for r in pieces.collect():
        back[r.doc_id][r.start] = bytes(r.ids)
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(v for _, v in sorted(back[r.doc_id].items())), "<u4").tolist() == ids
    length = {r.id: r.length for r in pieces.collect()}
    filled = defaultdict(list)
    for r in packing.pack(pieces, 64).collect():
        filled[r.sequence_id].append((r.offset, length.pop(r.id)))
    assert not length
    for places in filled.values():
        at = 0
        for offset, n in sorted(places):
            assert offset == at
            at += n
        assert at <= 64
    total = sum(n for places in filled.values() for _, n in places)
    assert len(filled) <= 1.03 * total / 64 + 1


def test_packing_in_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_SWEEP", 150)
    rng = random.Random(5)
    sizes = [rng.choice([7, 30, 30, rng.randint(1, 100)]) for _ in range(900)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(sizes)), "id long, length long"), 100).collect()
    filled = Counter()
    for r in rows:
        filled[r.sequence_id] += sizes[r.id]
    assert len(rows) == 900 and max(filled.values()) <= 100 and len(filled) <= 1.06 * sum(sizes) / 100 + 1


def test_shards_fit_and_split_no_more_than_needed(docs):
    limit = 2000
    rows = sharding.assign_shards(docs, [F.col("doc_id")], limit).collect()
    size = Counter()
    for r in rows:
        size[r.shard] += len((r.text or "").encode())
    assert len(rows) == docs.count()
    named = {s: n for s, n in size.items() if not s.startswith("row-")}
    assert max(named.values()) <= limit and [s for s in size if s.startswith("row-")]
    for shard in named:  # a bucket was split only when too large: its parent holds more than the limit
        assert sum(n for s, n in named.items() if s.startswith(shard[:-1])) > limit
    assert {r.shard for r in sharding.assign_shards(docs.limit(0), [F.col("doc_id")], limit).collect()} == set()


def test_mixture_meets_its_weights_and_repeats_itself(spark):
    rows = [(i, "big" if i % 4 else None, "x" * 10) for i in range(8000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0)], "source string, weight double")
    first, again = (Counter(map(tuple, mixing.mix_sources(table, weights).collect())) for _ in range(2))
    share = sum(n for r, n in first.items() if r[1] is None) / sum(first.values())
    assert first == again and max(first.values()) == 1 and abs(share - 0.75) < 0.02 and abs(sum(first.values()) - 8000) < 400
    counts = Counter(Counter(r[0] for r in first if r[1] is None).values())  # Poisson with mean 3
    assert abs(counts[3] / 2000 - 0.224) < 0.04 and abs(counts[1] / 2000 - 0.149) < 0.04


def test_personal_data_is_found_and_masked(spark):
    # Made-up personal data: documented test numbers and reserved names.
    text = "é me@mail.example.org from 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 not 4111 1111 1111 1112, +1 (407) 555-7710, GB82 WEST 1234 5698 7654 32, ssn 123-45-6789"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "plain")], "doc_id long, text string")
    spans = {r.doc_id: r.s for r in rows.select("doc_id", personal_data.find_spans(F.col("text")).alias("s")).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in spans[1]] == [
        ("email", "me@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (407) 555-7710"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "123-45-6789")]
    masked = {r.doc_id: r.text for r in personal_data.redact_documents(rows).collect()}
    assert masked == {1: "é [EMAIL] from [IP] not 10.0.0.256, card [CARD] not 4111 1111 1111 1112, [PHONE], [IBAN], ssn [NATIONAL_ID]", 2: None, 3: "", 4: "plain"}


def test_labels_after_a_value_count_as_much_as_labels_before_it(spark):
    # Made-up numbers and keys.
    key = "aB3dE6gH9jK2mN5pQ8sT"
    texts = ["123-45-6789 (SSN)", f"{key} is the API key", "SSN: 123-45-6789", f"parts 123-45-6789 and {key}", "123-45-6789" + " far" * 20 + " ssn"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in personal_data.redact_documents(rows).orderBy("doc_id").collect()] == [
        "[NATIONAL_ID] (SSN)", "[ACCESS_KEY] is the API key", "SSN: [NATIONAL_ID]", *texts[3:]]


def test_licences_are_told_apart_by_name_version_and_variant():
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
              "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    cases = {
        "Licensed under the BSD License": "BSD", "Released under the BSD 2-Clause License": "BSD-2-Clause", "Licensed under the Zeta License": None,
        header.format("", "2"): "GPL-2.0-or-later", header.format("", "3"): "GPL-3.0-or-later",
        header.format("Lesser ", "2.1"): "LGPL-2.1-or-later", header.format("Affero ", "3"): "AGPL-3.0-or-later",
        "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0", "Licensed under CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "CC-BY-SA-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "MPL-2.0",
    }
    known = licences.prepare(licences.WORDINGS, licences.MIN_COVERAGE)
    got = {text: [n["licence"] for n in licences.find_notices(text, known, licences.MIN_COVERAGE)] for text in cases}
    assert got == {text: [licence] if licence else [] for text, licence in cases.items()}


def test_licences_in_the_words_people_use():
    cases = {
        "Licensed under the Apache 2.0 license": "Apache-2.0", "Released under the GPLv3": "GPL-3.0", "This project is MIT licensed": "MIT",
        "Creative Commons Attribution 4.0 International (CC BY 4.0)": "CC-BY-4.0", "Creative Commons Attribution-ShareAlike 4.0 International": "CC-BY-SA-4.0",
        "Distributed under the zlib licence": "Zlib", "Available under the Artistic License 2.0": "Artistic-2.0", "Licensed under the EUPL, version 1.2": "EUPL-1.2",
        "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later", "SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0-only",
        "SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1", "Licensed under the GNU General Public License version 2 or later": "GPL-2.0-or-later",
        "Released under GPLv2": "GPL-2.0", "Released under the terms of the studio": None, "a driving licence is available later": None,
    }
    known = licences.prepare(licences.WORDINGS, licences.MIN_COVERAGE)
    got = {text: [n["licence"] for n in licences.find_notices(text, known, licences.MIN_COVERAGE)] for text in cases}
    assert got == {text: [licence] if licence else [] for text, licence in cases.items()}


def test_icons_and_unclosed_controls_do_not_swallow_the_page():
    page = "<body><svg class='logo'/><article><p>One <svg viewBox='0 0 1 1'/>line.</p><div><button>Share</div><p>Two <button>Copy</button>words.</p><svg><path d=''><p>Three.</p></article>"
    assert html_text.main_text(page, None) == "One line.\nTwo words.\nThree."


def test_class_names_do_not_remove_the_article():
    story = "<p>The first paragraph of a story.</p><p>The second paragraph of it.</p>"
    side = "<div class='sidebar'>Other things</div><div class='comments'>I agree with all of this story, and more.</div>"
    widget = "<div class='elementor-widget elementor-widget-text'>{}</div>"
    pages = [
        f"<body><div class='layout with-sidebar'><article><div class='entry-header'><h1>News</h1></div>{story}</article>{side}</div>",
        f"<body><div class='layout with-sidebar'><div class='entry-header'><h1>News</h1></div>{story}{side}</div>",
        f"<body><header>Site</header><div class='post'><header class='entry-header'><h1>News</h1></header>{story}</div>{side}",
        f"<body><div class='page'>{widget.format('<h1>News</h1>')}{''.join(widget.format(p + '</p>') for p in story.split('</p>')[:2])}{side}</div>",
    ]
    assert [html_text.main_text(page, None) for page in pages] == ["News\nThe first paragraph of a story.\nThe second paragraph of it."] * 4


def test_whole_articles_on_hosts_with_several_kinds_of_pages(spark):
    long = "A long sentence of the story that goes on and on. " * 8
    news = f"<body><article><h1>News</h1><p>Lead.</p><div class='body'><p>{long}</p></div><section><p>More.</p></section></article>"
    guide = f"<body><article><p>Short note.</p></article><div class='guide'><h1>Guide</h1><div class='steps'><p>{long}</p></div></div>"
    rows = [(i, "http://a.example/x", news if i % 4 else guide) for i in range(12)] + [(12, "http://a.example/x", guide.replace("guide", "rare"))]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = long.strip()
    assert got == {i: f"News\nLead.\n{story}\nMore." if i % 4 else f"Guide\n{story}" for i in range(13)}


def test_the_language_stage_keeps_recognised_texts_under_their_language(spark):
    kind = "doc_id long, text string, lang string"
    learned = [(i, "the and with this that" if i % 2 else "der und ich nicht ein", "en" if i % 2 else "de") for i in range(40)]
    asked = [(100, "the and with", None), (101, "der und nicht", "en"), (102, "жук щит", None), (103, "12 !?", None), (104, None, "en")]
    rows = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(learned + asked, kind), "").where("doc_id >= 100").collect()
    assert {(r.doc_id, r.lang) for r in rows} == {(100, "en"), (101, "de")}
    unlabelled = spark.createDataFrame([(i, text, None) for i, text, _ in asked], kind)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()} == {100, 101, 102}


def test_copies_are_not_paired_with_each_other(spark, monkeypatch):
    rows, save = {}, jaccard_join.written

    def counted(table, name):
        out = save(table, name)
        rows.setdefault(name, []).append(out.count())
        return out

    monkeypatch.setattr(jaccard_join, "written", counted)
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text)] * 6 + [(2, text + " more")] * 5, "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.similar_documents(docs).collect()} == {1}
    assert max(rows["candidate-sets"]) == 2 and max(rows["verified-links"]) == 1
