"""Corpus operators on small rows, compared with brute force.  All texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import components, language, licences, line_dedup, mixing, near_dedup, packing, quality, shingles, toxicity
from reviewlens.llm.queries import tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, removed string"
ODD = [
    (1, None, None, None, 0.5, "x"), (2, "", "en", "a", None, None), (3, " \n\t ", None, "a", None, None),
    (None, "words without an id", "en", None, None, None), (5, "same row twice", "en", "b", 1.0, "y"),
    (5, "same row twice", "en", "b", 1.0, "y"), (6, "1234 !!! ...", "en", "b", None, None),
    (7, "long " * 30_000, "en", "b", None, None), (8, "x" * 200_000, None, "c", None, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _texts(seed, n, words=60):
    rnd = random.Random(seed)
    return [" ".join(rnd.choice("alpha beta gamma delta eps zeta eta theta iota kappa".split()) + str(rnd.randrange(40)) for _ in range(words)) for _ in range(n)]


def _components(sets, percent):
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in sets}


def test_near_duplicates_equal_brute_force_with_a_large_group(spark):
    rnd = random.Random(5)
    rows = _texts(1, 25)
    base = rows[0].split()
    for _ in range(130):  # one large group at all distances, partly linked only through others
        copy = list(base)
        for at in rnd.sample(range(len(copy)), rnd.choice([0, 1, 1, 2, 3])):
            copy[at] = f"new{rnd.randrange(10**6)}"
        rows.append(" ".join(copy))
    rows += ["a b", "A b", "a", None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    sets = {}
    for i, t in enumerate(rows):
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    want = _components(sets, 80)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, shingle_words=4).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets
    }


def test_near_duplicates_of_odd_rows(odd, empty):
    got = near_dedup.near_duplicates(odd).collect()
    assert len(got) == len(ODD) and all(r.kept for r in got)
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert near_dedup.near_duplicates(empty).count() == 0


def test_components_of_chains_and_rings(spark):
    rnd = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100 + i, 100 + (i + 7) % 20) for i in range(20)] + [(200, 200)]
    rnd.shuffle(links)
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(20)}


def test_repeated_passages_equal_a_sequential_pass(spark):
    rnd = random.Random(3)
    lines = ["one", "two", " three ", "four", "", "five"]
    rows = [(i, "\n".join(rnd.choice(lines) for _ in range(rnd.randrange(12)))) for i in range(60)]
    seen, want = set(), {}
    for i, text in rows:
        split = text.split("\n")
        full = [(k, x.strip()) for k, x in enumerate(split) if x.strip()]
        gone = set()
        for k in range(len(full) - 2):
            window = tuple(x for _, x in full[k : k + 3])
            if window in seen:
                gone |= set(range(full[k][0], full[k + 2][0] + 1))
            seen.add(window)
        want[i] = ("\n".join(x for k, x in enumerate(split) if k not in gone), len(gone))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = line_dedup.drop_repeated_passages(docs).select("doc.doc_id", "text", "removed_lines").collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in got} == want
    assert any(n for _, n in want.values())


def test_repeated_passages_of_odd_rows(odd, empty):
    got = line_dedup.drop_repeated_passages(odd)
    assert sorted(map(str, got.select("doc.*").collect())) == sorted(map(str, odd.collect()))
    assert got.where("NOT text <=> doc.text OR removed_lines > 0").count() == 0
    assert line_dedup.drop_repeated_passages(empty).count() == 0


def test_mix_meets_targets_and_repeats_itself(spark):
    rnd = random.Random(4)
    rows = [(i, "w " * rnd.randrange(1, 50), rnd.choice(["a", "b", "b", "b", "c", None, "Z"])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()))
    source = {i: s for i, _, s in rows}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        s = source[r.doc_id]
        size[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    weights = dict(zip(["Z", "a", "b", "c", None], [5, 2, 1, 5, 2]))
    want, left, free = {s: 0.0 for s in size}, 1.5 * sum(size.values()), set(size)
    while left > 1e-6:
        total, over = sum(weights[s] for s in free), 0
        for s in list(free):
            want[s] += left * weights[s] / total
            if want[s] > 2 * size[s]:
                over, want[s] = over + want[s] - 2 * size[s], 2 * size[s]
                free.discard(s)
        left = over
    assert all(abs(target[s] - want[s]) < 1e-6 * want[s] and abs(taken[s] - want[s]) <= 50 for s in size)


def test_mix_of_odd_rows(odd, empty):
    got = mixing.mix_sources(odd).collect()
    assert len(got) == len(ODD) and all(r.taken <= 2 * r.size for r in got)
    repeated = mixing.repeat_to_targets(odd)
    assert repeated.columns == odd.columns and repeated.count() > 0
    assert mixing.mix_sources(empty).count() == 0


def test_packing_round_trip(odd, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [(20, "it's  a\n\n test's  end "), (21, " leading"), (22, "café 你好 \U0001f600 <|endoftext|> x"), (23, "word " * 5000)]
    docs = odd.select("doc_id", "text").where("doc_id < 5").union(odd.sparkSession.createDataFrame(texts, "doc_id bigint, text string"))
    source = {r.doc_id: r.text for r in docs.collect()}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file()).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(source)
    for doc_id, text in source.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        at = 0
        for piece, start, length, crc in sorted(pieces[doc_id]):
            assert start == at and (piece == 0 or length == 2048)
            assert crc == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[at : at + length]))
            at += length
        assert at == len(ids)
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_documents(odd, tokenizer_file()).where("doc_id IS NULL").count() == 1
    assert packing.pack_documents(empty, tokenizer_file()).count() == 0


def test_languages_of_mixed_and_odd_texts(spark, odd, empty):
    english, greek = "the cat sat on the mat with that hat", "η γάτα κάθεται στο χαλί"
    german = "der hund und die katze sitzen nicht auf dem tisch"
    learned = spark.createDataFrame([(i, t, n) for i, (t, n) in enumerate([(english, "en"), (greek, "el"), (german, "de")] * 5)], "doc_id bigint, text string, lang string")
    model = language.fit_languages(learned)
    asked = spark.createDataFrame([(f"{english} {english} {greek}",), (german,), (greek,)], "text string")
    first, second, third = [r.l for r in asked.coalesce(1).select(language.language_of(F.col("text"), model).alias("l")).collect()]
    assert (first.lang, first.span_langs, first.span_starts) == ("en", ["en", "el"], [0, 18]) and second.lang == "de" and third.lang == "el"
    rows = odd.select("text", language.language_of(F.col("text"), model).alias("l")).collect()
    assert all((r.l.lang == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in rows)
    marks = spark.createDataFrame([("\u0301\u0300",), ("\u0301 e\u0301",)], "text string").select(language.language_of(F.col("text"), model)["lang"]).collect()
    assert marks[0][0] == "und" and marks[1][0] != "und"
    assert language.fit_languages(empty) is None
    assert {r.l.lang for r in odd.select(language.language_of(F.col("text"), None).alias("l")).collect()} == {"und"}


def test_classifiers_take_odd_rows(spark, odd, empty):
    labels = spark.createDataFrame([(i, i % 2, (i + 1) % 2) for i in range(1, 9)], "doc_id bigint, quality int, toxic int")
    for marks in (labels, labels.limit(0)):
        model = toxicity.fit_toxicity(odd, marks)
        scores = [r[0] for r in odd.select(toxicity.toxicity_of(F.col("text"), model)).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
        rules = quality.fit_quality(odd, marks)
        scores = [r[0] for r in quality.with_ratios(odd, "doc_id").select(rules.score()).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_held_out_accuracy(spark, data_root):
    from reviewlens.llm import queries

    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    share = lambda df, test: df.where("held_out").agg(F.avg(F.expr(test).cast("double"))).first()[0]
    assert share(queries.score_toxicity(spark, folder).join(labels, "doc_id"), "predicted = toxic") > 0.9
    assert share(queries.score_quality(spark, folder).join(labels, "doc_id"), "predicted = quality") > 0.95
    assert share(queries.identify_languages(spark, folder).join(docs, "doc_id"), "lang_pred = lang") > 0.98


def test_licence_notices(spark, odd, empty):
    texts = ["Some words first.\nReleased under the MIT License.\nMore words.", "He lost his driver's license. It rains.",
             "Licensed under the Apache License, Version 2.0", "Licensed under CC BY-NC 4.0."] + _texts(9, 40, 12)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = licences.licence_notices(docs)
    assert sorted((r.doc_id, r.sentence_no, r.licence) for r in got.collect()) == [(0, 1, "MIT"), (2, 0, "Apache-2.0"), (3, 0, "CC-BY-NC")]
    assert "Python" not in got._jdf.queryExecution().toString() and "Pandas" not in got._jdf.queryExecution().toString()
    assert licences.licence_notices(odd).count() == 0 and licences.licence_notices(empty).count() == 0


def test_licence_notices_inside_longer_sentences(spark):
    told = {
        "Copyright 2020 Jane Doe, released under the MIT License": ["MIT"],
        "You can find the code on our site, where it is released under the MIT License and kept up by many volunteers": ["MIT"],
        "The source, which I wrote last summer in my kitchen, is released under the GPL and anybody may fork it": ["GPL"],
        "Readers, permission is hereby granted, free of charge, to any person obtaining a copy of our magazine at the kiosk by the lake": ["MIT"],
        "The toolkit is licensed under the Apache License, Version 2.0, and the printed manual that comes with it is licensed under CC BY 4.0": ["Apache-2.0", "CC-BY"],
        "He was hired under the terms of the contract with the city": [],
        "The album was released under the name of the band in the spring of 1999": [],
        "Released under the Foobar License": [],
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*told, *_texts(9, 40, 12)])], "doc_id bigint, text string")
    found = defaultdict(list)
    for r in licences.licence_notices(docs).collect():
        found[r.sentence].append(r.licence)
    assert {t: sorted(found.pop(t, [])) for t in told} == told and not found


def test_licence_relatives_get_their_own_names(spark):
    gnu = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    told = [
        (gnu.format("Affero General Public License"), "AGPL"), (gnu.format("Lesser General Public License"), "LGPL"),
        (gnu.format("General Public License"), "GPL"), ("Our parser is released under the LGPL and was written in a week", "LGPL"),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted", "ISC"),
        ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "EPL"),
        ("This software is provided 'as-is', without any express or implied warranty.", "zlib"),
        ("Distributed under the Boost Software License, Version 1.0.", "Boost"), ("MIT License", "MIT"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy", "MIT"),
        ("Permission is hereby granted, free of charge, to any person or organization", "Boost"),
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*[t for t, _ in told], *_texts(9, 40, 12)])], "doc_id bigint, text string")
    found = defaultdict(set)
    for r in licences.licence_notices(docs).collect():
        found[r.doc_id].add(r.licence)
    assert found == {i: {n} for i, (_, n) in enumerate(told)}


def test_versions_of_gnu_licences(spark):
    wrapped = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version."
    told = [
        (wrapped.format(2), {"2"}), (wrapped.format(3), {"3"}), ("SPDX-License-Identifier: GPL-3.0-or-later", {"3"}),
        ("SPDX-License-Identifier: LGPL-2.1-or-later", {"2.1"}), ("This work is licensed under the GNU General Public License, version 2", {"2"}),
        ("Released under the GPL", {None}), ("Licensed under the Apache License, Version 2.0", {None}),
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*[t for t, _ in told], *_texts(9, 40, 12)])], "doc_id bigint, text string")
    found = defaultdict(set)
    for r in licences.licence_notices(docs).collect():
        found[r.doc_id].add(r.version)
    assert found == {i: v for i, (_, v) in enumerate(told)}


def test_copies_count_once_in_the_licence_background(spark):
    texts = _texts(12, 12)
    copies = spark.createDataFrame([(t,) for t in texts for _ in range(30)], "text string")
    notices = [["^ released", "released under", "under the", "the gpl", "gpl $"]]
    got = {(r.half, *r.pairs): r.n for r in licences.ordinary_sentences(copies, notices).collect()}
    once = licences.ordinary_sentences(spark.createDataFrame([(t,) for t in texts], "text string"), notices)
    assert got == {(r.half, *r.pairs): r.n for r in once.collect()} and sum(got.values()) >= len(texts)


def test_every_sentence_counts_in_the_licence_background(spark):
    texts = [f"Number {i} was released under the moon.\nNothing else happened on day {i}." for i in range(9_000)]
    rows = licences.ordinary_sentences(spark.createDataFrame([(t,) for t in texts], "text string"), [["released under", "under the", "the gpl"]]).collect()
    assert {tuple(r.pairs) for r in rows} == {(), ("released under", "under the")} and sum(r.n for r in rows) == 18_000


def test_rows_under_one_id_spread_over_packing_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    docs = spark.createDataFrame([(i, "same words") for i in [None] * 300 + [7] * 300], "doc_id bigint, text string")
    rows = packing.pack_documents(docs, tokenizer_file()).collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.sequence_id >> 32] += 1
    assert len(rows) == 600 and len(sizes) == 6 and max(sizes.values()) < 200


def test_words_of_any_length_are_one_word_wherever_they_start():
    long = "xyz" * 1_200_000
    texts = [f"{long} end", "a b c", f"{long} end", long + "x", f"one {long}\tend"]
    first, _, again, other, three = [s.tolist() for s in shingles.shingle_sets(texts, 1)]
    assert len(first) == 2 and first == again and len(other) == 1 and other[0] not in first
    assert len(three) == 3 and set(first) < set(three)
