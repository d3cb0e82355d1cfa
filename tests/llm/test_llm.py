"""The training-data operators against brute force, exact round trips and held-out accuracy, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweave.llm import chat, decontamination, fixity, jaccard_join, langid, licences, mixing, neighbours, quality, token_counts
from logweave.operators import components
from tests.conftest import sf_dir

DOCS = "doc_id long, text string, lang string, source string, vertex string"


def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def docs(spark, texts, lang=None, source="s"):
    return spark.createDataFrame([(i, t, lang, source, "clash") for i, t in enumerate(texts)], DOCS)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 6))) for _ in range(n))


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [None, "", " \t", "One", "one", "a b", "A  b", "x" * 50000]
    for n in (6, 8, 12, 20, 40, 90, 200):
        for _ in range(4):
            words = sentence(rng, n).split()
            for _ in range(5):
                changed = list(words)
                for _ in range(rng.randrange(0, 1 + n // 20 + 1)):
                    changed[rng.randrange(n)] = "new"
                texts.append(" ".join(changed))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k : k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(docs(spark, texts), width, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard_join.similar_documents(docs(spark, [])).count() == 0


def test_repeated_rows_link_and_count_alike(spark):
    table = docs(spark, ["a b c d e f g", "x"]).union(docs(spark, ["a b c d e f g"]))
    assert sorted(map(tuple, jaccard_join.similar_documents(table).collect())) == [(0, 3, 0), (0, 3, 0), (1, 1, 1)]
    assert sorted(r["copies"] for r in mixing.mix_sources(table, share=2.0).collect()) == [2, 2, 2]


def test_components_of_stars_and_chains(spark):
    star = [(0, i) for i in range(1, 300)]
    chain = [(i, i + 1) for i in range(1000, 1200)]
    found = components.components(spark.createDataFrame(star + chain + [(5000, 5001)], "a long, b long")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row["component"], []).append(row["vertex"])
    assert sorted(map(sorted, groups.values())) == [list(range(300)), list(range(1000, 1201)), [5000, 5001]]


def test_documents_without_an_id_stay(spark):
    rows = [(1, "a b c d e f g", None, "s", ""), (2, "A b c d e f g", None, "s", ""), (None, "some other words", None, "s", "")]
    table = spark.createDataFrame(rows, DOCS)
    assert {r["doc_id"] for r in jaccard_join.keep_one_of_each(table).collect()} == {1, None}
    assert {r["doc_id"] for r in mixing.mixed_documents(table, share=2.0).collect()} == {1, 2, None}


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(4)
    parts = ["a", "'s", "'re", "'", " ", "  ", "\n", "é", "中", "1", "23", "!", "<|endoftext|>", "the", "ing", " ", "😀"]
    texts = [None, "", " " * 2000, "a" * 3000, *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000))]
    got = {r["doc_id"]: r for r in token_counts.token_counts(docs(spark, texts), tokenizer_file(), limit=20).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((text or "").encode()), n > 20)


def test_token_counts_with_a_small_memory(monkeypatch):
    with open(tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    rng = random.Random(1)
    texts = [pa.array([sentence(rng, 40)]) for _ in range(30)]
    counter = token_counts.TokenCounter(definition)
    whole = [counter.count(t)[0] for t in texts]
    monkeypatch.setattr(token_counts, "MOST_STATES", 50)
    monkeypatch.setattr(token_counts, "MOST_PAIRS", 50)
    assert [counter.count(t)[0] for t in texts] == whole
    with pytest.raises(ValueError):
        token_counts.TokenCounter(definition.replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true'))


def test_copies_of_a_text_weigh_as_one(spark):
    rng = random.Random(3)
    texts = [sentence(rng, 30) for _ in range(40)]
    model = langid.fit_languages(docs(spark, texts + texts[:1] * 500, "en"), sample=100, centroids=1)
    near = langid.weighted(langid.trigram_counts(pa.array(texts)), model.idf) @ model.centroids[0]
    # If copies filled the sample, the centroid would be the copied text itself, with a cosine near 1.
    assert near[0] < 2 * np.median(near)


def test_languages_on_held_out_documents(spark):
    rows = langid.document_languages(spark, sf_dir("0.01")).join(spark.read.parquet(f"{sf_dir('0.01')}/documents.parquet"), "doc_id")
    right = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = langid.identify_languages(docs(spark, [None, "", "12 ...", "the cat " * 30], "en"), F.lit(False)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd] == ["und", "und", "und", "en"]
    assert langid.identify_languages(docs(spark, ["no labels"]), F.lit(False)).first()["lang_pred"] == "und"


def test_sampling_follows_the_weights(spark):
    # Of 3,000 documents a third weighs 1, a third 2 and a third 4; a few have no weight.
    rows = [(i, float(np.log([1, 2, 4][i % 3]))) for i in range(3000)] + [(5000, None), (5001, None)]
    table = spark.createDataFrame(rows, "doc_id long, log_weight double").persist()
    drawn = [{r["doc_id"] for r in quality.gumbel_top_k(table, 300, seed).where("selected").collect()} for seed in range(6)]
    assert all(len(d) == 300 for d in drawn) and len(drawn[0] & drawn[1]) < 100
    counts = [sum(i % 3 == w for d in drawn for i in d) for w in range(3)]
    # The first draws are in proportion 1 : 2 : 4; later ones a little less, since heavy ones run out.
    assert 1.5 < counts[1] / counts[0] < 2.5 and 1.5 < counts[2] / counts[1] < 2.3
    assert quality.gumbel_top_k(table, 4000, 1).where("selected").count() == 3000
    assert quality.gumbel_top_k(table, 0, 1).where("selected").isEmpty()


def test_largest_equals_sorting(spark, monkeypatch):
    monkeypatch.setattr(quality, "FEW", 5)
    rng = random.Random(9)
    keys = [rng.choice([rng.gauss(0, 1), rng.gauss(0, 1) * 1e6, 3.0]) for _ in range(500)]
    table = spark.createDataFrame([(k,) for k in [*keys, None]], "key double").persist()
    for k in (1, 2, 100, 250, 499, 500):
        assert quality.largest(table, k) == sorted(keys, reverse=True)[k - 1]
    assert quality.largest(table, 501) is None and quality.largest(table, 0) is None


def test_resampling_and_filter_keep_clean_and_drop_junk(spark):
    rng = random.Random(1)
    texts = [sentence(rng, 60) for _ in range(80)] + ["%% ## $$ " * 40, "word " * 200, None, "", sentence(rng, 60_000)]
    good = spark.range(40).withColumnRenamed("id", "doc_id")
    table = docs(spark, texts)
    got = {r["doc_id"]: r for r in quality.resample(table, good).collect()}
    assert sum(r["selected"] for r in got.values()) == 71 and not any(got[i]["selected"] for i in range(80, 84))
    assert got[82]["log_weight"] is got[83]["log_weight"] is None
    clash = table.withColumn("good_id", F.lit(1)).withColumn("w", F.lit(1))
    assert sorted(r["doc_id"] for r in quality.keep_like_target(clash, good).collect()) == [*range(80), 84]
    assert quality.resample(docs(spark, []), good.limit(0)).count() == 0


def test_benchmark_texts_are_found_whole_and_reordered(spark):
    rng = random.Random(2)
    item = sentence(rng, 30)
    w = item.split()
    texts = [sentence(rng, 50) + " " + item.upper(), " ".join(w[15:]) + " x " + " ".join(w[:15]), " ".join(w[:12]), sentence(rng, 80), None, ""]
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    got = {r["doc_id"]: (r["item_id"], r["covered_words"], len(r["tiles"])) for r in decontamination.contaminated_documents(docs(spark, texts), items).collect()}
    assert got == {0: (1, 30, 1), 1: (1, 30, 2)}
    assert sorted(r["doc_id"] for r in decontamination.without_benchmark(docs(spark, texts), items).collect()) == [2, 3, 4, 5]


def test_short_benchmark_texts_are_found_inside_long_documents(spark):
    rng = random.Random(4)
    long = sentence(rng, 40)
    items = spark.createDataFrame([(1, "Zebra"), (2, "one two  three four"), (3, long)], "item_id long, text string")
    texts = [f"{sentence(rng, 30)} zebra {sentence(rng, 30)}", f"{sentence(rng, 9)} One two three\nfour {sentence(rng, 9)}", "one two three and four " + sentence(rng, 30), "zebra", f"x {long} zebra", "one two three"]
    got = sorted((r["doc_id"], r["item_id"], r["covered_words"]) for r in decontamination.contaminated_documents(docs(spark, texts), items).collect())
    assert got == [(0, 1, 1), (1, 2, 4), (3, 1, 1), (4, 1, 1), (4, 3, 40)]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randrange(0, 60)), None, s, "") for i, s in enumerate(["a", "b", "c", None, ""] * 300)] + [(9999, None, None, "a", "")]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).join(spark.createDataFrame(rows, DOCS).select("doc_id", "source"), "doc_id")
    by_source = got.groupBy("source").agg(F.max("source_size").alias("size"), F.max("target").alias("target"), F.sum("taken").alias("taken"), F.sum("size").alias("sum")).collect()
    assert sum(r["target"] for r in by_source) == pytest.approx(1.5 * sum(r["sum"] for r in by_source))
    assert all(r["size"] == r["sum"] and r["target"] <= 2 * r["size"] and abs(r["taken"] - r["target"]) <= 120 for r in by_source)
    assert got.where("taken > 2 * size").isEmpty()
    assert mixing.mix_sources(docs(spark, [])).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns with control strings of this and other templates.
    said = ["<|end|> hi", "<\\|turn|>\\", "\\### Assistant: </turn> ok", "", None, "<|endoftext|> é 😀\n"]
    rows = [(c, t, ["user", "assistant", None][t % 3], said[(c + t) % 6]) for c in range(6) for t in range(6)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_turns(table, tokenizer_file()), tokenizer_file()).collect()}
    for c in range(6):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        learnt = "".join(t for role, t in turns if role == "assistant")
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 16)) + 2 * rng.normal(size=(6, 16))[np.arange(600) % 6]
    vectors[7] = vectors[9] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0, None]), (1004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect()
    assert len(got) == 60 * 5 and [r["vec_id"] for r in got if r["query_id"] == 50][:2] == [7, 9]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -2)
    hits = sum(r["vec_id"] in np.argsort(-cosines[r["query_id"]])[:5] for r in got)
    assert hits >= 0.9 * len(got)


def test_fixity_audit_names_the_faulty_records(spark):
    rows = [(i // 100, (i % 100) * 3000, i, f"record {i}" if i % 7 else None) for i in range(300)]
    # Made-up damage: one record altered, one lost, one added.
    damaged = [r if r[2] != 42 else (*r[:3], "record 4?") for r in rows if r[2] != 150] + [(2, 999_999, 777, "more")]
    schema = "archive long, offset long, record_id long, content string"
    one, two = spark.createDataFrame(rows, schema), spark.createDataFrame(damaged, schema)
    assert {(r["record_id"], r["fault"]) for r in fixity.audit(one, two).collect()} == {(42, "changed"), (150, "missing"), (777, "added")}
    assert fixity.audit(one, one).isEmpty()


def test_fixity_audit_of_changed_ids_and_archived_pages(spark):
    schema = "archive long, offset long, record_id long, content string"
    rows = [(0, i * 10, i, "same") for i in range(6)]
    # Made-up damage: record 1 became record 9, with and without a changed neighbour.
    for other in ("same", "changed"):
        damaged = [(0, 10, 9, "same") if r[2] == 1 else (*r[:3], other) if r[2] == 2 else r for r in rows]
        got = {(r["record_id"], r["fault"]) for r in fixity.audit(spark.createDataFrame(rows * 2, schema), spark.createDataFrame(damaged, schema)).collect()}
        assert got == {(1, "missing"), (9, "added")} | ({(2, "changed")} if other == "changed" else set())
    pages = spark.createDataFrame([(0, "http://a", "<p>"), (1, None, None), (7, "http://b", "é"), (None, "x", "y")], "page_id long, url string, html string")
    records = fixity.archived_pages(pages, fixity.warc_record(), per_archive=5).orderBy("record_id").collect()
    sizes = [len(f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: {u}\r\nContent-Length: {len(h.encode())}\r\n\r\n{h}\r\n\r\n".encode()) for u, h in (("http://a", "<p>"), ("", ""), ("http://b", "é"))]
    assert [(r["archive"], r["offset"], r["length"]) for r in records] == [(0, 0, sizes[0]), (0, sizes[0], sizes[1]), (1, 0, sizes[2])]
    assert fixity.audit(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).isEmpty()


def test_fixity_audit_of_records_without_archive_offset_or_id(spark):
    schema = "archive long, offset long, record_id long, content string"
    rows = [(None, 10, 1, "a"), (None, 10, 2, "b"), (3, None, 3, "c"), (3, None, 4, "d"), (3, 70, None, "e"), (3, 80, None, "f"), (None, None, None, "g"), (None, None, None, "h")]
    # Made-up damage: b, c, e and g altered, d lost.
    damaged = [(*r[:3], r[3].upper() if r[3] in "bceg" else r[3]) for r in rows if r[3] != "d"]
    assert fixity.audit(spark.createDataFrame(rows, schema), spark.createDataFrame(rows, schema)).count() == 0
    got = fixity.audit(spark.createDataFrame(rows, schema), spark.createDataFrame(damaged, schema)).collect()
    faults = [(None, 10, 2, "changed"), (3, None, 3, "changed"), (3, None, 4, "missing"), (3, 70, None, "changed"), (None, None, None, "missing"), (None, None, None, "added")]
    assert sorted(map(str, ((r["archive"], r["offset"], r["record_id"], r["fault"]) for r in got))) == sorted(map(str, faults))


def test_licence_notices(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 40) for _ in range(60)] + [sentence(rng, 9) + "\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", None, ""]
    got = {r["doc_id"]: (r["paragraph"], r["family"]) for r in licences.licence_notices(docs(spark, texts)).collect()}
    assert got == {60: (1, "MIT"), 61: (0, "CC-BY-NC-4.0")}


def test_licence_notices_with_other_words_and_over_lines(spark):
    rng = random.Random(7)
    # Made-up owner; the wordings are those of the licences.
    notices = {
        "Copyright 2024 Jane Roe. Released under the MIT License.": (0, "MIT"),
        "This project is released under the MIT License, see LICENSE for details.": (0, "MIT"),
        "# SPDX-License-Identifier: MIT\nimport os": (0, "MIT"),
        "Jane Roe\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
        "in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
        "copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:": (2, "MIT"),
        " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.": (0, "GPL-3.0"),
        "Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or promote products derived from\n"
        "this software without specific prior written permission.": (0, "BSD-3-Clause"),
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:": (0, "unknown"),
        "Licensed under the Apache License, Version 2.0. " + sentence(rng, 300).capitalize(): (0, "Apache-2.0"),
    }
    texts = [*notices, *(sentence(rng, 40) for _ in range(60))]
    got = [(r["doc_id"], (r["paragraph"], r["family"])) for r in licences.licence_notices(docs(spark, texts)).collect()]
    assert sorted(got) == list(enumerate(notices.values()))


def test_licences_of_other_versions_and_variants_stay_unknown(spark):
    rng = random.Random(8)
    others = ["This work is licensed under the GNU General Public License, version 2.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-ND 4.0.", "Licensed under CC BY-NC-SA 4.0.",
              "This work is licensed under the GNU Lesser General Public License, version 3.", "Tool version 3 is licensed under the GNU General Public License, version 2.",
              "Use of this source code is governed by a BSD 2-Clause license.", "SPDX-License-Identifier: MIT-0",
              "Secondary License means either the GNU General Public License, Version 2.0, or the GNU Affero General Public License, Version 3.0."]
    same = {"Tool version 2 is licensed under the GNU General Public License, version 3.": "GPL-3.0", "Licensed under GPLv3.": "GPL-3.0", "Licensed under CC-BY-4.0.": "CC-BY-4.0"}
    texts = [*others, *same, *(sentence(rng, 40) for _ in range(60))]
    got = {r["doc_id"]: r["family"] for r in licences.licence_notices(docs(spark, texts)).collect()}
    assert [got.get(i, "unknown") for i in range(len(texts))] == ["unknown"] * len(others) + list(same.values()) + ["unknown"] * 60


def test_licence_families_are_those_the_model_predicts(spark, monkeypatch):
    rng = random.Random(10)
    plain = [sentence(rng, 40) for _ in range(60)]
    # Worded unlike any template, but with the words of one.
    texts = ["This tool is under the terms of the MIT License, as is.", "Code: Apache License 2.0. Texts: CC BY 4.0.", "The license of my car has expired.", *plain]
    named = lambda: sorted((r["doc_id"], r["family"]) for r in licences.licence_notices(docs(spark, texts)).collect() if r["family"] != "unknown")
    assert named() == [(0, "MIT"), (1, "Apache-2.0"), (1, "CC-BY-4.0")]
    # Without a possible family, templates alone name nothing.
    monkeypatch.setattr(licences, "POSSIBLE", 1.1)
    assert named() == []
    assert licences.licence_notices(docs(spark, [])).isEmpty()


def test_every_ordinary_sentence_counts_when_licences_are_learnt(spark):
    # More sentences than any fixed number of them, in two bags: each is counted once, and copies aren't parted.
    texts = spark.range(12_000).select(F.array(F.lit("word"), F.col("id").cast("string")).alias("words"), F.when(F.col("id") % 3 == 0, F.array(F.lit("of the"), F.lit("and or"))).otherwise(F.array(F.lit("and or"), F.lit("of the"))).alias("terms"))
    copies = spark.range(7_000).select(F.array(F.lit("same")).alias("words"), F.array().cast("array<string>").alias("terms"))
    got = {tuple(r["terms"]): (r["learnt"], r["unseen"]) for r in licences.count_bags(texts.union(copies)).collect()}
    assert set(got) == {("and or", "of the"), ()}
    assert sum(got["and or", "of the"]) == 12_000 and min(got["and or", "of the"]) > 5_000
    assert sorted(got[()]) == [0, 7_000]
