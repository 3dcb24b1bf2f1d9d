"""Each operator against a plain statement of its rules, on small rows made up here and on the small tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from larder.llm import bpe, decontaminate, html_text, jobs, language_id, licenses, line_dedup, quality, shingle_join, stages, texthash, token_files, vector_dedup
from larder.llm.graph import components

# Invented texts: missing, empty, blank, very long, repeated, with odd white space and a special token's name.
ODD_TEXTS = [
    None, "", " ", "one", "one two three four", "One  two\tthree four", "same line\nsame line", "a b c d e f g h i j k", "a b c d e f g h i j k",
    "A b c d e f g h i j K", "a b c d e f g h i j k l", "x" * 50_000, "wort " * 20_000, "end <|endoftext|> text", "\0 zero", "日本語 テキスト です", "é b\r\nc",
]
ODD_SCHEMA = "doc_id long, text string, lang string, n long, `id` string, shingle string, slot int"


def odd_docs(spark, texts=ODD_TEXTS):
    """The texts with ids from 0 and further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, "en" if i % 3 else None, None, "x", "y", 1) for i, text in enumerate(texts)], ODD_SCHEMA)


def collected(df):
    return sorted(map(tuple, df.collect()), key=repr)


def tokenizer():
    return Tokenizer.from_file(jobs.tokenizer_file())


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_groups(sets, linked):
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if linked(sets[a], sets[b]):
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


def plain_components(linked):
    """The smallest reachable position per row of a symmetric table of links."""
    group = np.arange(len(linked))
    while True:
        nearest = np.minimum(group, np.where(linked, group, len(linked)).min(axis=1))
        if (nearest == group).all():
            return group
        group = nearest


def shares_shingles(a, b):
    return bool(a) and bool(b) and 100 * len(a & b) >= 75 * len(a | b)


def assert_groups(docs):
    sets = {row["doc_id"]: plain_set(row["text"]) for row in docs.collect()}
    expected = plain_groups(sets, shares_shingles)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), expected[i]) for i, s in sets.items()}


def edited_texts(seed, count):
    """Made-up texts of which many are edits of a few others, some right at the limit."""
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    bases = [list(rng.choice(vocabulary, size)) for size in (12, 25, 60, 200)]
    texts = []
    for _ in range(count):
        words = list(bases[rng.integers(len(bases))])
        for _ in range(rng.integers(0, 1 + len(words) // 25)):
            words[rng.integers(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words[: len(words) - rng.integers(0, 4)]))
    return texts


@pytest.mark.parametrize("texts", [ODD_TEXTS, edited_texts(1, 150)])
def test_shingle_groups_equal_all_pairs(spark, texts):
    assert_groups(odd_docs(spark, texts))


def test_shards_find_links_without_leaders():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 400, rng.integers(5, 300))).astype(np.uint64) for _ in range(60)]
    sets += [np.unique(np.r_[s[: len(s) * 9 // 10], rng.integers(400, 500, 3)]).astype(np.uint64) for s in sets]
    lists = shingle_join.InvertedLists(sets)
    for query in sets:
        expected = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(s, query)) >= 75 * len(np.union1d(s, query))]
        assert sorted(lists.search(query, 75)) == expected


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, components(spark, spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_encoding_equals_the_library(spark):
    library, rng = tokenizer(), np.random.default_rng(5)
    texts = ODD_TEXTS + ["".join(rng.choice(list("ab thein\n'.s1é"), 80)) for _ in range(300)]
    with open(jobs.tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    for encoder in (bpe.GuessingEncoder(definition), token_files.LibraryEncoder(definition)):
        for text, packed in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(packed, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
    for text, row in zip(ODD_TEXTS, sorted(bpe.token_digests(odd_docs(spark), jobs.tokenizer_file()).collect())):
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text or "")]
        assert tuple(row)[1:] == (len(ids), *digests)
    encoded = bpe.encode_texts(odd_docs(spark), jobs.tokenizer_file())
    assert encoded.columns == [*odd_docs(spark).columns, "token_ids"] and encoded.count() == len(ODD_TEXTS)


def test_words_are_encoded_once_whatever_follows_them():
    with open(jobs.tokenizer_file(), encoding="utf-8") as file:
        encoder = token_files.LibraryEncoder(file.read())
    new, encode_new = [], encoder.encode_new
    encoder.encode_new = lambda pieces: new.extend(pieces) or encode_new(pieces)
    texts = ["a stone wall", "a stone; a wall! (stone) a stone's wall: stone?", "see\nétés, a étés; 'tis\n'tis 7, 7; x.y"]
    library = tokenizer()
    for text in texts:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(new) == len(set(new))
    assert [piece for piece in new if "stone" in piece] == ["stone", "(stone"]


def test_slices_hold_bounded_text_and_every_row(monkeypatch):
    monkeypatch.setattr(token_files, "BYTES_AT_ONCE", 10)
    texts = ["a" * 4, "é" * 3, None, "b", "c" * 30, "", "d" * 10, None]
    slices = list(token_files._slices(pa.record_batch([pa.array(range(8)), pa.array(texts)], names=["doc_id", "text"])))
    assert [rows.num_rows for rows in slices] == [3, 1, 1, 3]
    assert [text for rows in slices for text in rows.column(1).to_pylist()] == texts


def test_token_files_keep_order_and_ids(spark, tmp_path):
    docs = odd_docs(spark).repartition(5)
    token_files.write_tokens(docs, f"{tmp_path}/tokens", jobs.tokenizer_file(), end_id=2)
    library, start = tokenizer(), 0
    rows = token_files.token_checksums(token_files.read_tokens(spark, f"{tmp_path}/tokens")).orderBy("doc_id").collect()
    for text, row in zip(ODD_TEXTS, rows, strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def plain_lines(texts, least):
    def key(line):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    docs = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    return [[line for line in (text or "").split("\n") if not key(line) or docs[key(line)] < least] for text in texts]


def test_repeated_lines_go(spark):
    texts = ODD_TEXTS + [f" Sign UP now\t\nown {i}\n\n" for i in range(4)] + ["sign up now", "É", "é"]
    got = line_dedup.drop_repeated_lines(odd_docs(spark, texts), min_docs=3).orderBy("doc_id").collect()
    for text, lines, row in zip(texts, plain_lines(texts, 3), got, strict=True):
        assert row["text"] == "\n".join(lines)
        assert (row["n_lines"], row["n_lines"] - row["n_dropped"]) == (len((text or "").split("\n")), len(lines))


def test_tiles_find_reordered_passages(spark):
    item = " ".join(f"q{i}" for i in range(40))
    moved = " ".join([f"q{i}" for i in range(20, 40)] + ["between"] + [f"q{i}" for i in range(20)])
    half = " ".join(f"q{i}" for i in range(20))
    texts = [f"before {item.upper()} after", moved, half, "a b c d e f g", None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    got = decontaminate.benchmark_overlaps(odd_docs(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"], len(r["tiles"])) for r in got] == [(0, 1, 1.0, 1), (1, 1, 1.0, 2)]
    left = decontaminate.drop_contaminated(odd_docs(spark, texts), benchmark)
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 4, 5]


# An invented page with everything that should go, broken markup and character references.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><p>Site name</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>First   part<br>of it.<p>Short.</p><!-- <p>no</p> --><div class="comments"><p>Nice read!</p></div><p>Caf&eacute; &lt;b&gt;</p></article>
<aside>More</aside><form>Name <input></form><footer>&copy; us</footer></body></html>"""


def test_page_text(spark):
    expected = "A & B\n\nFirst part of it.\n\nShort.\n\nCafé <b>"
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    assert collected(html_text.extract_pages(pages)) == [(1, "u", expected, len(expected)), (2, None, "", 0), (3, "v", "", 0)]


def test_open_blocks_follow_their_neighbours():
    assert html_text.settle([None, True, None, None, False, None]) == [True, True, True, False, False, False]
    assert html_text.settle([True, None, False]) == [True, False, False]
    long_text = "<p>" + "It was the best of the times and it was the worst of them. " * 5 + "</p>"
    assert html_text.main_text(f"<div><a>Home</a> <a>News</a></div>{long_text}<p>Yes.</p>{long_text}").count("\n\n") == 2


def test_signs_around_the_article_do_not_hide_it():
    story = "<p>The harbour was quiet in the morning, and the boats of the village were still at the pier.</p>"
    reply = "<div class='comments'><article><p>I was there on the same day and it was as you say, but the wind was cold.</p></article></div>"
    expected = story[3:-4]
    for opening, closing in [
        ("<div class='site has-sidebar'><article>", "</article></div>"), ("<div id='nav-page'><main>", "</main></div>"), ("<form id='page'><article>", "</article></form>"),
        ("<main><div class='with-sidebar'><article>", "</article></div></main>"), ("<article class='no-comments'>", "</article>"), ("<main>", "</main>"), ("<div>", "</div>"),
    ]:
        assert html_text.main_text(f"<body>{opening}{story}{closing}{reply}</body>") == expected, opening


def test_paragraphs_do_not_depend_on_stop_words():
    links = "<div><a href='/'>Etusivu</a> <a href='/u'>Uutiset</a></div>"
    # Invented Finnish sentences.
    finnish = ["Satama oli aamulla hiljainen, ja kylän veneet olivat vielä laiturissa odottamassa tuulta.", "Kalastajat joivat kahvia ja katselivat, kuinka sumu hitaasti väistyi saarten takaa."]
    assert html_text.main_text(links + "".join(f"<p>{p}</p>" for p in finnish * 3) + links) == "\n\n".join(finnish * 3)
    english = "The harbour was quiet in the morning, and the boats of the village were still at the pier."
    dense = "Fishermen drank strong coffee, watching morning fog slowly leave several distant islands."
    assert dense in html_text.main_text(f"{links}<p>{english}</p><p>{dense}</p><p>{english}</p>{links}")


def test_vector_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((20, 16))
    vectors = [list(map(float, base[i % 20] + 0.1 * rng.standard_normal(16))) for i in range(300)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(300 + i, vectors[0], 0) for i in range(5)]
    rows += [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, [None, 1.0], 0), (404, vectors[0], None), (405, [], 1)]
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = {i: (np.array(v), label) for i, v, label in rows if i < 400}

    def linked(a, b):
        return a[1] == b[1] and a[0] @ b[0] / np.linalg.norm(a[0]) / np.linalg.norm(b[0]) >= 0.93

    groups = plain_groups(good, linked)
    for i, value in good.items():
        links = sum(linked(value, other) for j, other in good.items() if j != i)
        assert got[i] == (links, groups[i], groups[i] == i)
    assert all(got[i] == (0, i, True) for i in range(400, 406))


def test_windows_reach_across_tasks(spark):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.standard_normal((300, 8)), 2, axis=0) + 0.001 * rng.standard_normal((600, 8))
    rows = [(i, list(map(float, v)), 0) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["component_id"] for r in vector_dedup.near_vectors(table, window=16, threshold=0.9999).collect()}
    assert np.mean([got[i] == i - i % 2 for i in range(600)]) > 0.97


def test_vector_links_do_not_depend_on_tasks(spark):
    rng = np.random.default_rng(6)
    centre = rng.standard_normal(8)
    table = spark.createDataFrame([(i, list(map(float, centre + 0.01 * rng.standard_normal(8))), 0) for i in range(100)], "vec_id long, embedding array<double>, label int")
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = collected(vector_dedup.near_vectors(table))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == sorted(((i, 99, 0, i == 0) for i in range(100)), key=repr)


def test_dense_vector_groups_keep_all_links(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(16)
    vectors = np.concatenate([centre + 0.25 * rng.standard_normal((2500, 16)), rng.standard_normal((500, 16))])
    table = spark.createDataFrame([(i, list(map(float, v)), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    expected = linked.sum(axis=1) - 1
    groups = plain_components(linked)
    for window in (64, vector_dedup.WINDOW, 4096):
        got = {r["vec_id"]: r for r in vector_dedup.near_vectors(table, window=window).collect()}
        counts = np.array([got[i]["n_links"] for i in range(3000)])
        assert (counts <= expected).all() and counts.sum() >= 0.999 * expected.sum()
        assert np.mean([got[i]["component_id"] == groups[i] for i in range(3000)]) >= 0.999
    assert (counts == expected).all()


def test_license_notices(spark):
    filler = " ".join(f"word{i}" for i in range(500))
    texts = [None, "", filler, *(f"{filler} {n.upper()} {filler}" for notices in licenses.NOTICES.values() for n in notices), "the license of MIT", "MIT License"]
    expected = [(3 + i, name) for i, name in enumerate(name for name, notices in licenses.NOTICES.items() for _ in notices)]
    got = {(r["doc_id"], r["license"]) for r in licenses.license_notices(odd_docs(spark, texts)).where("containment = 1").collect()}
    assert set(expected) <= got and {i for i, _ in got} == {i for i, _ in expected}


# Invented documents around usual notices; each names just the licences beside it.
STATED = [
    ("Licensed under the MIT License.", {"MIT"}),
    ("This project is distributed under the terms of the MIT licence.", {"MIT"}),
    ("This is under a Creative Commons Attribution-NonCommercial 4.0 International License", {"CC-BY-NC-4.0"}),
    ("Licensed under CC BY-NC-SA 4.0.", {"CC-BY-NC-SA-4.0"}),
    ("Released under the MIT License or under the Apache License, Version 2.0, as you like.", {"MIT", "Apache-2.0"}),
    ("Under the GNU Lesser General Public License version 3 or under the GNU General Public License version 3.", {"LGPL-3.0", "GPL-3.0"}),
    ("Copyright Jane Doe. All rights reserved.", {"all-rights-reserved"}),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", {"LGPL-2.1"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
    ("The MIT campus has a general license to teach, version 3 of which is public.", set()),
    *(
        (
            f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either "
            f"version {version} of the License, or (at your option) any later version. See the GNU General Public License for details.",
            {name},
        )
        for name, kind, version in [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
    ),
]


def test_licenses_are_told_apart(spark):
    filler = " ".join(f"word{i}" for i in range(77))
    cases = STATED + [(notice, {name}) for name, notices in licenses.NOTICES.items() for notice in notices]
    got = collected(licenses.license_notices(odd_docs(spark, [f"{filler} {text} {filler}" for text, _ in cases])).select("doc_id", "license"))
    assert got == sorted(((i, name) for i, (_, names) in enumerate(cases) for name in names), key=repr)


def test_languages_of_held_out_documents(spark, sf01):
    docs = jobs.table(spark, sf01, "documents")
    rows = language_id.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert all((zlib.crc32(str(r["doc_id"]).encode()) % 5) == 0 for r in rows)
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    odd = {r["doc_id"]: r for r in language_id.identify_languages(odd_docs(spark)).collect()}
    assert len(odd) == len(ODD_TEXTS) and all(odd[i]["lang_pred"] == "und" for i in (0, 1, 2))


def test_quality_sampling_keeps_good_documents(spark, sf01):
    scored = jobs.sampled_documents(spark, sf01).join(jobs.table(spark, sf01, "labels"), "doc_id").collect()
    assert np.mean([r["selected"] for r in scored if r["quality"] == 1]) > 0.98
    assert np.mean([r["selected"] for r in scored if r["quality"] == 0]) < 0.1
    good = spark.createDataFrame([(3,), (None,)], "doc_id long")
    assert quality.sample_documents(odd_docs(spark), good, k=5)[0].where("selected").count() == 5


def test_kth_largest(spark):
    values = [0.5, 0.5, 0.5, -3.0, 1e9, 7.25, 7.25]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert [quality.kth_largest(table, k) for k in range(1, 8)] == sorted(values, reverse=True)


def test_word_hashes_follow_words():
    import pyarrow as pa

    texts = pa.array(["", "Ab c", None, "c\x0bab", "abc", "  "])
    ((first, data, offsets),) = texthash.text_blocks(texts)
    with np.errstate(over="ignore"):
        words, bounds = texthash.word_hashes(data, offsets)
    assert bounds.tolist() == [0, 0, 2, 2, 4, 5, 5]
    assert words[0] == words[3] and words[1] == words[2] and len(set(words.tolist())) == 3


def test_empty_tables_give_empty_results(spark):
    docs = odd_docs(spark).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    good = spark.createDataFrame([], "doc_id long")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in (
        shingle_join.similar_groups(docs), line_dedup.drop_repeated_lines(docs), decontaminate.benchmark_overlaps(docs, benchmark),
        language_id.identify_languages(docs), quality.sample_documents(docs, good)[0], licenses.license_notices(docs), vector_dedup.near_vectors(vectors),
        bpe.token_digests(docs, jobs.tokenizer_file()),
    ):
        assert result.count() == 0


def test_pipeline_stages_take_effect(spark, sf01):
    docs = jobs.table(spark, sf01, "documents")
    columns = docs.columns
    for name, stage in stages.STAGES[:-1]:
        following = stage(spark, docs, sf01)
        assert following.columns == columns, name
        docs = following
    result = stages.run(spark, sf01)
    assert result.columns == [*columns, "token_ids"]
    assert 0 < result.count() < jobs.table(spark, sf01, "documents").count()
    assert os.environ["TOKENIZER_DIR"]
