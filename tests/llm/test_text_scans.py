"""Contamination, personal data, licences, languages and near-duplicates on small made-up texts."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.llm import decontaminate, language, licences, ngram_join, personal_data

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def texts(spark, *rows):
    """Rows with columns that clash with names the operators use."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, print string, n long")


@pytest.fixture(scope="module")
def prose():
    pick = random.Random(3)
    return [" ".join(pick.choice("abcdefghijklmnopqrstuvwxyz") * 3 + str(pick.randrange(200)) for _ in range(60))
            for _ in range(12)]


def test_contamination_counts_words_in_whole_windows(spark, prose):
    item, short = " ".join(prose[0].split()[:20]), "Only four words, here"
    docs = texts(spark, (1, prose[0]), (2, prose[1]), (3, None), (4, ""), (5, "so: only FOUR words here!"), (5, prose[2]),
                 (6, prose[3] + " " + " ".join(prose[0].split()[:12])), (2, prose[1]))
    bench = spark.createDataFrame([(10, item), (9, short), (8, None), (7, item)], "item_id long, text string")
    got = {(r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated)
           for r in decontaminate.contamination(docs, bench).collect()}
    assert got == {(1, 60, 20, 2, True), (2, 60, 0, 0, False), (3, 0, 0, 0, False), (4, 0, 0, 0, False),
                   (5, 5, 4, 1, True), (5, 60, 0, 0, False), (6, 72, 0, 0, False)}
    by_shuffle = decontaminate.contamination(docs, bench, broadcast_windows=1)
    assert {tuple(r)[:6] for r in by_shuffle.collect()} == {
        tuple(r)[:6] for r in decontaminate.contamination(docs, bench).collect()}
    assert by_shuffle.count() == docs.count()


def test_contamination_is_removed_by_document_or_span(spark, prose):
    bench = spark.createDataFrame([(1, "Only four words, here")], "item_id long, text string")
    docs = texts(spark, (1, "(so) only four words here, then"), (1, prose[0]), (2, None))
    kept = decontaminate.remove_contamination(docs, bench)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {prose[0], None}
    cut = decontaminate.remove_contamination(docs, bench, "spans")
    assert {r.text for r in cut.collect()} == {"(so) then", prose[0], None}
    assert decontaminate.remove_contamination(docs, bench.limit(0)).count() == 3


def test_near_duplicates_match_all_pairs(spark, prose):
    pick, rows = random.Random(5), []
    for base in prose:
        for _ in range(6):
            changed = base.split()
            for _ in range(pick.randrange(4)):
                changed[pick.randrange(60)] = str(pick.random())
            rows.append(" ".join(changed))
    rows += [None, "", "  \t", "two words", "Two\nWORDS", prose[0], "É x", "é x"]
    docs = texts(spark, *enumerate(rows))

    def grams(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [grams(t) for t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = ngram_join.keep_one_per_group(docs)
    assert {r.doc_id for r in kept.collect()} == set(group) and kept.columns == docs.columns
    assert ngram_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_where_ids_repeat(spark, prose):
    near = prose[0] + " end"
    docs = texts(spark, (1, prose[0]), (2, prose[1]), (2, prose[1]), (3, near), (3, prose[2]), (4, prose[3]), (4, prose[3] + " end"),
                 (5, None), (5, None), (None, prose[1]), (None, prose[4]), (None, prose[4]))
    kept = ngram_join.keep_one_per_group(docs)
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    fours = [row for row in got if row[0] == 4]
    assert len(fours) == 1 and kept.columns == docs.columns
    assert got == sorted([(1, prose[0]), (2, prose[1]), (3, prose[2]), *fours, (5, None), (5, None), (None, prose[4])], key=str)


def test_texts_stay_where_they_are_when_few_documents_go(spark, prose):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for ids that are too many for Spark's own choice
    try:
        kept = ngram_join.keep_one_per_group(texts(spark, (1, prose[0]), (2, prose[0] + " end"), (3, prose[1])))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert {r.doc_id for r in kept.collect()} == {1, 3}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan


def test_sketches_drop_pairs_met_by_chance_and_no_similar_one(spark):
    pick = np.random.default_rng(3)
    sets, pairs = [], []
    for size in (1, 3, 60, 64, 65, 130, 256, 300, 5000):
        whole = pick.integers(0, 1 << 64, size, dtype=np.uint64)
        for kept in (1, 0.9, 0.87, 0.8, 0.75, 0.5, 0):
            new = pick.integers(0, 1 << 64, size - int(kept * size), dtype=np.uint64)
            for other in (np.append(whole[:int(kept * size)], new), whole[:int(kept * size)]):
                if 4 * len(other) >= 3 * size:
                    pairs.append((len(sets), len(sets) + 1))
                    sets += [whole, other]
    table = spark.createDataFrame([(i, len(s), ngram_join._sketch(s).tolist()) for i, s in enumerate(sets)],
                                  "key long, n int, sketch array<long>")
    found = {tuple(r) for r in ngram_join._likely_pairs(table, spark.createDataFrame(pairs, "a long, b long"), 75).collect()}
    common = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a, b in pairs}
    similar = {(a, b) for (a, b), n in common.items() if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)}
    assert similar <= found < set(pairs)
    assert not [pair for pair in found if not common[pair]]


def test_shingles_do_not_depend_on_slices(monkeypatch):
    text = "Some words  here,\n and Ümlauts 😀 more " * 50
    whole = ngram_join.Shingler(5)(text)
    monkeypatch.setattr(ngram_join, "CHUNK", 7)
    assert (ngram_join.Shingler(5)(text) == whole).all()


def test_personal_data_spans(spark):
    # Made-up addresses and numbers for the test.
    docs = texts(
        spark, (1, "é😀 mail a@b.com_x@y.org, 1.2.3.4 or 300.1.1.1"), (2, None), (3, "9" * 30_000), (4, "a" * 30_000),
        (5, "card 4111 1111-1111 1111 not 4111 1111 1111 1112; +1 (743) 555-3824."), (1, "plain"), (3, "9" * 30_000))
    got = sorted((r.doc_id, r.spans) for r in personal_data.find_personal_data(docs).collect())
    assert got == [(1, ""), (1, "email:8:15,email:15:23,ip:25:32"), (2, ""), (3, ""), (3, ""), (4, ""),
                   (5, "card:5:24,phone:50:67")]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_span_labelers_are_weighed_by_agreement():
    learned = personal_data.train_span_classifier([([1, 1, 0, 1], 60), ([-1, 0, -1, -1], 60), ([1, -1, 0, 0], 5)])
    assert min(learned.weights[0], learned.weights[3]) > 0


def test_licences(spark):
    apache = "Licensed under the Apache License, Version 2.0 (the License)"
    gpl = dict((label, text) for label, text, _ in licences.TEMPLATES)["gpl"]
    docs = texts(spark, (1, f"x {apache} and mit license MIT License"), (2, gpl), (3, None), (4, "a license to mit"),
                 (5, "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"), (6, "word " * 20_000))
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licences.scan_licences(docs).collect()}
    assert got == {1: (3, 4, 14, "apache,mit", "apache,mit"), 2: (1, 19, 19, "gpl", "gpl"), 3: (0, None, None, "", ""),
                   4: (0, None, None, "", ""), 5: (0, None, None, "", "bsd"), 6: (0, None, None, "", "")}
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_creative_commons_terms_are_told_apart(spark):
    long = "This work is licensed under a Creative Commons Attribution{} International License"
    cases = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY 4.0.": "cc-by", "text (CC-BY-SA)": "cc-by-sa",
        "Licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd", "please cc by noon": "", long.format(" 4.0"): "cc-by",
        long.format("-NonCommercial 4.0"): "cc-by-nc", long.format("-ShareAlike 4.0"): "cc-by-sa",
        long.format("-NoDerivatives 4.0"): "cc-by-nd", long.format("-NonCommercial-ShareAlike 4.0"): "cc-by-nc-sa",
        "Creative Commons Attribution-Noncommercial-No Derivative Works 3.0 Unported": "cc-by-nc-nd",
        "Text under CC BY-NC, all of the images under CC BY": "cc-by,cc-by-nc"}
    docs = texts(spark, *enumerate([*cases, *["other words"] * 50]))
    got = {r.doc_id: r.labels for r in licences.scan_licences(docs).collect()}
    assert {text: got[i] for i, text in enumerate(cases)} == cases


def test_language_on_held_out_documents(spark, data_root):
    guessed = language.document_language_query(spark, os.path.join(data_root, "sf0.01")).where("held_out")
    known = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right = guessed.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_without_letters_or_labels(spark):
    docs = texts(spark, (1, None), (2, "12 34 !"), (3, "word"))
    assert {r.lang_pred for r in language.identify_language(docs, None).collect()} == {"und"}
    assert language.train_language_model(docs.withColumn("lang", F.lit(None).cast("string"))) is None
