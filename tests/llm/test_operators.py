"""Every text operator against a plain version, on small rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rinkflow.llm import (decontamination, language_codes, language_model, licenses, mixing,
                          near_duplicates, personal_data, quality, toxicity)
from rinkflow.llm.components import connected_components
from rinkflow.llm.cuckoo import CuckooFilter
from rinkflow.llm.line_store import LineStore
from tests.llm import plain, rows

# Columns that users may have; their names are also used inside the operators.
CLASHES = ("key", "id", "words", "size", "score", "component", "prediction", "features", "spans", "a", "b",
           "target", "tilt", "source_size", "meta.id", "position", "lines", "hash")


@pytest.fixture(scope="module")
def table() -> list[tuple]:
    return rows.documents()


@pytest.fixture(scope="module")
def docs(spark, table):
    return spark.createDataFrame(table, rows.SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(docs):
    """The documents with further columns, a repeated row and a row of nulls."""
    nulls = docs.limit(1).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    return docs.union(docs.where("doc_id = 3")).union(nulls).withColumns(
        {name: F.lit(name) for name in CLASHES})


def test_shared_lines_match_a_plain_version(spark, docs, table):
    store = LineStore(spark, shards=4)
    store.insert(docs)
    found = {r["doc_id"]: (r["lines"]["total"], r["lines"]["dropped"], r["text"]) for r in store.clean(docs).collect()}
    assert found == plain.kept_lines(rows.by_id(table))


def test_deleting_documents_reverses_their_insertion(spark, docs, table):
    store = LineStore(spark, shards=4)
    early, late = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    store.insert(early)
    before = {r["doc_id"]: r["text"] for r in store.clean(early).collect()}
    store.insert(late)
    store.insert(late)  # changes nothing
    both = {r["doc_id"]: r["text"] for r in store.clean(docs).collect()}
    assert both == {k: v[2] for k, v in plain.kept_lines(rows.by_id(table)).items()}
    store.delete(late)
    store.delete(late)
    assert {r["doc_id"]: r["text"] for r in store.clean(early).collect()} == before
    assert store.references().join(late, "doc_id").count() == 0


def test_a_reopened_store_goes_on(spark, docs, table):
    first = LineStore(spark, shards=1)
    first.insert(docs.where("doc_id % 2 = 0"))
    LineStore(spark, first.store.path, shards=1).insert(docs.where("doc_id % 2 = 1"))
    again = LineStore(spark, first.store.path, shards=1)
    expected = {k: v[2] for k, v in plain.kept_lines(rows.by_id(table)).items()}
    assert {r["doc_id"]: r["text"] for r in again.clean(docs).collect()} == expected


def test_a_grown_filter_loses_no_key_when_documents_go(spark):
    line = lambda k: f"line number {k} that many documents hold"
    page = lambda doc, start: (doc, "\n".join(line(k) for k in range(start, start + 3000)))
    store = LineStore(spark, min_documents=1, shards=1)
    for start in (0, 3000, 6000):  # the filter grows with each insert
        store.insert(spark.createDataFrame([page(start + d, start) for d in range(2)], "doc_id long, text string"))
    store.delete(spark.createDataFrame([(0,), (1,)], "doc_id long"))
    assert store.shared_lines().count() == 6000


def test_cuckoo_filter_forgets_only_what_is_deleted():
    rng = random.Random(1)
    keys = [rng.randbytes(16) for _ in range(5000)]
    held = CuckooFilter(expected=5000)
    for key in keys:
        held.insert(key)
    for key in keys[:2500]:
        held.delete(key)
    again = CuckooFilter(held.to_bytes())
    assert all(key in again for key in keys[2500:])
    assert sum(key in again for key in keys[:2500]) < 25


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_brute_force(docs, table, size):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in near_duplicates.near_duplicate_groups(docs, size).collect()}
    assert found == plain.groups(rows.by_id(table), size)


def test_a_large_group_of_near_copies_keeps_its_links(spark):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for k in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
        texts.append((k, " ".join(words)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), 4)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {
        k: c for k, (_, c) in plain.groups(dict(texts), 4).items()}


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(60)] + [(100 + k, 100) for k in range(1, 30)] + [(7, 7)]
    found = {r["id"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(61)}, **{100 + k: 100 for k in range(30)}}


def test_language_is_found_on_held_out_texts(spark, docs):
    rng = random.Random(9)
    new = [(k, rows.prose(rng, 20, lang), lang) for k, lang in enumerate(("en", "de") * 30)]
    frame = spark.createDataFrame(new, "doc_id long, text string, lang string")
    found = language_codes.with_language(frame, language_codes.fit(docs)).collect()
    assert sum(r["language"]["lang"] == r["lang"] for r in found) >= 58


def test_numerals_are_no_letters(spark, docs):
    model = language_codes.fit(docs)
    frame = spark.createDataFrame([("½",), ("²³",), ("①",), ("½ ok",)], "text string")
    assert [r["language"]["lang"] == "und" for r in language_codes.with_language(frame, model).collect()] == [True] * 3 + [False]


def test_texts_without_letters_have_no_language(spark, docs):
    texts = spark.createDataFrame([(None,), ("",), ("12 34 !!",), ("\U0001F600",)], "text string")
    found = language_codes.with_language(texts, language_codes.fit(docs)).collect()
    assert {(r["language"]["lang"], r["language"]["score"]) for r in found} == {("und", 0.0)}


@pytest.mark.parametrize("languages", [2, 4, 6, 12])
def test_codewords_differ_in_several_bits(languages):
    code = language_codes.codewords(languages)
    distances = [(code[a] != code[b]).sum() for a in range(languages) for b in range(a)]
    assert min(distances) >= (1 if languages == 2 else len(code[0]) // 4)


def test_benchmark_passages_match_a_plain_version(spark, docs, table):
    texts = rows.by_id(table)
    items = {"7": " ".join(texts[6].split()[5:40]), "12": texts[9].upper(), "3": "two words", "4": None, "5": "!!",
             "6": "no document holds this passage of a test anywhere at all"}
    benchmark = spark.createDataFrame([(int(k), v) for k, v in items.items()], "item_id long, text string")
    expected = {k: plain.benchmark_hits(v, items) for k, v in texts.items()}
    for slice_words in (decontamination.SLICE_WORDS, 20):
        hits = decontamination.with_benchmark_hits(docs, benchmark, slice_words=slice_words)
        found = hits.select("doc_id", "benchmark_hits", decontamination.n_hit().alias("n")).collect()
        assert {r[0]: (r[1]["n_words"], r["n"], r[1]["items"]) for r in found} == expected
    clean = {r["doc_id"] for r in decontamination.without_benchmark(docs, benchmark).collect()}
    assert clean == {k for k, v in expected.items() if not v[1]}


def test_quality_measurements_match_a_plain_version(docs, table):
    found = {r["doc_id"]: tuple(r[1:]) for r in quality.ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert found == {k: plain.measurements(v) for k, v in rows.by_id(table).items()}


def test_ablation_counts_what_a_rule_alone_rejects(docs):
    ledger = quality.ledger(docs).cache()
    found = {r["rule"]: (r["fail"], r["fail_only_this"]) for r in quality.ablation(ledger, 2).collect()}
    masks = [r["failed"] & quality.bits(quality.POLICIES[2]) for r in ledger.collect()]
    assert found == {rule: (sum(m >> k & 1 for m in masks), masks.count(1 << k))
                     for k, rule in enumerate(quality.RULES)}


def test_mix_meets_its_targets(docs, table):
    found = mixing.mixed(docs).select("doc_id", "source", "mix.*").collect()
    sizes = Counter()
    taken = Counter()
    for r in found:
        assert r["size"] == plain.measurements(rows.by_id(table)[r["doc_id"]])[0]
        assert 0 <= r["taken"] <= 2 * r["size"] and (r["taken"] > 0) == (r["position"] is not None)
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    low, high = 0.0, 2.0 * sum(sizes.values())
    for _ in range(200):  # words per unit of weight, by bisection
        level = (low + high) / 2
        total = sum(min(2 * sizes[s], level * weights[s]) for s in sizes)
        low, high = (level, high) if total < 1.5 * sum(sizes.values()) else (low, level)
    for s in sizes:
        assert abs(taken[s] - min(2 * sizes[s], level * weights[s])) <= 1
    again = mixing.mixed(docs.repartition(5)).select("doc_id", "source", "mix.*").collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_training_order_reads_every_taken_word_once(docs):
    mixed = mixing.mixed(docs).cache()
    read = mixing.training_order(mixed).collect()
    assert sum(r["words"] for r in read) == mixed.agg(F.sum("mix.taken")).first()[0]
    positions = [r["position"] for r in read]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1


def test_license_notices_are_found_in_long_texts(spark):
    rng = random.Random(2)
    texts = [(k, f"{rows.prose(rng, 70 + k)} {notice} {rows.prose(rng, 50)}")
             for k, notice in enumerate([*licenses.TEMPLATES.values(), "No notice in this text."] * 3)]
    texts += [(998, None), (999, "")]
    found = licenses.with_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    names = [*licenses.TEMPLATES, None]
    for r in found:
        expected = None if r["doc_id"] > 900 else names[r["doc_id"] % len(names)]
        assert [x["name"] for x in r["licenses"]] == ([expected] if expected else []), r["doc_id"]


@pytest.mark.parametrize("text, names", [
    ("Copyright 2020 A. Writer. All rights reserved.", ["proprietary"]),
    ("All rights reserved", ["proprietary"]),
    ("all rights are reserved", []),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
     "option) any later version.", ["LGPL-2.1-header"]),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
     "later version.", ["GPL-3.0-header"]),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met:", ["BSD-redistribution"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice", ["ISC-permission"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("Licensed under the MIT license", ["MIT-licensed"]),
    ("// SPDX-License-Identifier: MIT", ["MIT-tag"]),
    ("# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-tag"]),
    ("It comes with the Apache License 2.0.", ["Apache-2.0-name"]),
    ("Eclipse Public License 2.0", ["EPL-2.0"]),
    ("The identifier of a license is MIT", []),
])
def test_usual_notices_are_found(spark, text, names):
    found = licenses.with_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert [x["name"] for x in found["licenses"]] == names


def test_changed_notices_count_by_the_shingles_they_keep(spark):
    rng = random.Random(5)
    split = lambda text: re.findall(r"[^\W_]+", text.lower())
    runs = lambda words, size: {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}
    texts = []
    for notice in licenses.TEMPLATES.values():
        for changes in range(3):
            words = notice.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join([rows.prose(rng, 20), *words, rows.prose(rng, 20)]))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licenses.with_licenses(frame, containment=0.6).collect():
        expected = {}
        for name, notice in licenses.TEMPLATES.items():
            size = min(5, len(split(notice)))
            wanted = runs(split(notice), size)
            expected[name] = len(wanted & runs(split(texts[r["doc_id"]]), size)) / len(wanted)
        assert {x["name"]: x["containment"] for x in r["licenses"]} == {
            name: share for name, share in expected.items() if share >= 0.6}, texts[r["doc_id"]]


# Made-up addresses and numbers; none of them belongs to anyone.
PERSONAL = [
    "mail a.b@c-d.example.org, x@y, @z.de, p@q.r.s. and u@v.w_k@l.mn",
    "hosts 10.0.0.1 and 256.1.1.1 and 1.2.3.4.5.6.7.8 and 001.002.003.004 v1.2.3",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112, 378282246310005 and 12345678901234567890",
    "call +1 (555) 010-9999 or +49 30 1234567 or +1 2 or +1234567890123456 now",
    "é\U0001F600 é +33 1 23 45 67 89\n4111111111111111\n", "7 " * 9000, "a." * 9000, None, "",
]


def test_checked_personal_data_matches_a_plain_version(spark):
    frame = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.personal_data(frame).collect()}
    for k, text in enumerate(PERSONAL):
        expected = [(kind, *span) for kind, spans in plain.personal_spans(text).items() for span in spans]
        assert [tuple(s) for s in found[k] if s["kind"] in personal_data.PATTERNS] == expected


def test_a_text_with_very_many_addresses(spark):
    text = "é a@b.cc" * 100_000  # made-up addresses
    spans = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["spans"]
    assert [(s["start"], s["end"]) for s in spans] == plain.personal_spans(text)["email"]


def test_repeated_words_of_a_long_text(spark):
    words = [str(k) for k in range(300_000)]
    text = " ".join(words + words[1000:1004])
    row = quality.ledger(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["n_repeat_words"] == 8


def test_labelers_find_secrets_but_not_long_words(spark):
    rng = random.Random(4)
    texts = [f"the token = \"{rng.randbytes(20).hex()}\" is here" for _ in range(30)]  # made-up tokens
    texts += [f"a {'verylongword' * 3} stands here" for _ in range(60)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in personal_data.personal_data(frame).collect()}
    assert all(kinds[k] == (["secret"] if k < 30 else []) for k in kinds)


def test_toxicity_ranks_insults_higher(spark):
    rng = random.Random(6)
    texts = []
    for k in range(900):
        words = rows.prose(rng, 60).split(" ")
        if k % 3 == 0:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(["idiot", "moron", "grumblewort"])
        texts.append((k, " ".join(words), int(k % 3 == 0)))
    frame = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.select("doc_id", "text"), frame.where("doc_id < 600").select("doc_id", "toxic"))
    assert b"grumblewort" in model.learned
    found = toxicity.with_toxicity(frame.where("doc_id >= 600"), model).collect()
    assert min(r["toxicity"] for r in found if r["toxic"]) > max(r["toxicity"] for r in found if not r["toxic"])


def test_toxic_words_of_a_small_language_are_learned(spark):
    rng = random.Random(8)
    texts = []
    for k in range(1600):  # made-up insults; one toxic text in 25 is German
        lang, insult = ("de", "quatschnase") if k % 50 == 0 else ("en", "grumblewort")
        texts.append((k, f"{rows.prose(rng, 30, lang)} {insult if k % 2 == 0 else ''}", int(k % 2 == 0)))
    frame = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    assert {b"grumblewort", b"quatschnase"} <= model.learned


def test_language_model_scores_match_a_plain_version(docs, table):
    _check_language_model(docs, rows.by_id(table))


def test_language_model_counts_every_word_of_a_large_vocabulary(spark):
    rng = random.Random(3)
    texts = {k: " ".join(f"w{rng.randrange(100_000)} and w{k * 1000 + i} then" for i in range(1000)) for k in range(90)}
    texts[90] = texts[89]  # its rare pairs are seen twice
    assert len({w for text in texts.values() for w in text.split()}) > 1 << 16
    _check_language_model(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts)


def _shuffled_bytes(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(k).length() for k in range(files.size()))


def test_language_model_shuffles_few_bytes_a_word(spark):
    rng = random.Random(4)
    texts = [(k, " ".join(f"w{rng.randrange(50_000)}" for _ in range(1000))) for k in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(2)
    found = language_model.scored(docs)
    before = _shuffled_bytes(spark)
    assert found.count() == 200
    assert 0 < _shuffled_bytes(spark) - before < 200_000 * 30


def _check_language_model(docs, texts):
    words = {k: (v or "").lower().encode().split() for k, v in texts.items()}
    single = Counter(w for text in words.values() for w in text)
    pairs = Counter(p for text in words.values() for p in zip(text, text[1:]))
    total = sum(single.values())
    for r in language_model.scored(docs).collect():
        text = words[r["doc_id"]]
        assert r["n_words"] == len(text)
        if text:
            score = math.log(single[text[0]] / total) + sum(
                math.log(pairs[p] / single[p[0]] if pairs[p] > 1 else 0.4 * single[p[1]] / total)
                for p in zip(text, text[1:]))
            assert r["score"] == pytest.approx(score / len(text))
        else:
            assert r["score"] is None


def _applied(spark, frame, benchmark, labels):
    """Every operator on one table: name -> (result, whether it keeps the table's columns)."""
    store = LineStore(spark, shards=4)
    store.insert(frame)
    return {
        "lines": (store.clean(frame), True),
        "near duplicates": (near_duplicates.near_duplicate_groups(frame), False),
        "without near duplicates": (near_duplicates.without_near_duplicates(frame), None),
        "language": (language_codes.with_language(frame, language_codes.fit(frame)), True),
        "licenses": (licenses.with_licenses(frame), True),
        "quality": (quality.ledger(frame), False),
        "mix": (mixing.mixed(frame), True),
        "personal data": (personal_data.personal_data(frame), False),
        "benchmark": (decontamination.with_benchmark_hits(frame, benchmark), True),
        "language model": (language_model.scored(frame), None),
        "toxicity": (toxicity.with_toxicity(frame, toxicity.fit(frame, labels)), True),
    }


@pytest.mark.parametrize("empty", [False, True])
def test_odd_and_empty_tables(spark, odd, empty):
    frame = odd.limit(0) if empty else odd
    count = frame.count()
    benchmark = spark.createDataFrame([] if empty else [(None, "x"), (1, None), (1, "two words")],
                                      "item_id long, text string")
    labels = spark.createDataFrame([] if empty else [(3, 1), (6, 0), (9, None), (None, 1)], "doc_id long, toxic int")
    for name, (found, keeps) in _applied(spark, frame, benchmark, labels).items():
        got = found.collect()
        if keeps is not None:
            assert len(got) == count, name
        if keeps:
            assert set(frame.columns) <= set(found.columns), name
            assert all(r["component"] == "component" and r["key"] == "key" for r in got), name
