"""Every text job against a brute-force version, an exact round trip or held-out accuracy, and on odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow import session
from rillflow.llm import (bpe, decontaminate, language_id, license_scan, line_rules, markov, ngram_join, preferences, sharding,
                          url_filter)

ALNUM = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text):
    return re.findall(ALNUM, (text or "").encode().lower())


def random_text(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def near_copies(rng, n_bases=12, copies=9):
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(n_bases):
        base = [rng.choice(words) for _ in range(120)]
        for k in range(copies):
            text = list(base)
            for _ in range(k // 2):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), " ".join(text)))
    return rows


def brute_links(rows, threshold=0.8):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := word_list(t)) else set() for i, t in rows}
    links, parent = Counter(), {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold:
                links[a] += 1
                links[b] += 1
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (root(i), links[i]) for i in sets}


@pytest.mark.parametrize("block", [512, 4])
def test_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block)
    rows = near_copies(random.Random(1)) + [(1000, None), (1001, "two words"), (1002, "Two, words!"), (1003, "")]
    got = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.9999).collect()
    assert {r.id: (r.class_id, r.n_links) for r in got} == brute_links(rows)


def test_long_texts_link_once(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_WORDS", 100)
    rng = random.Random(4)
    texts = [random_text(rng, [f"w{i}" for i in range(900)], 90) for _ in range(12)]
    rows = [(2 * i + k, f"{text} end{k}") for i, text in enumerate(texts) for k in (0, 1)]
    got = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: (r.class_id, r.n_links) for r in got} == {i: (i - i % 2, 1) for i, _ in rows}


def test_close_copies_do_not_hide_weak_links(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    copied = random_text(rng, words, 60)
    rows = [(i, f"{copied} only{i}") for i in range(1700)]
    for i in range(80):
        # 80 of 100 runs of five words are shared, just enough for a link.
        shared = random_text(rng, words, 84)
        rows += [(10_000 + 2 * i + k, f"{shared} {random_text(rng, words, 10)}") for k in (0, 1)]
    got = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id >= 10_000, r.n_links) for r in got} == {(False, 1699), (True, 1)}


def test_one_document_of_a_class_stays(spark, odd_docs):
    rows = near_copies(random.Random(2), 3)
    kept = ngram_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in kept} == {c for c, _ in brute_links(rows).values()}
    left = ngram_join.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert [r.doc_id for r in left.where(F.col("text").startswith("a b c")).collect()] == [5]


def test_preference_pairs(spark):
    rows = [(1, s, i, r, t) for s, end in (("chosen", "good"), ("rejected", "bad")) for i, (r, t) in enumerate(
        [("system", "be brief"), ("user", "hello"), ("assistant", end), ("user", "more"), ("assistant", None)])]
    rows += [rows[0], (2, "chosen", None, None, "alone"), (None, "chosen", 0, "user", "lost"), (1, "other", 0, "user", "lost")]
    got = {r.pair_id: r for r in preferences.format_preferences(
        spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert (one.n_common, one.prompt) == (2, "<|system|>\nbe brief<|end|>\n<|user|>\nhello<|end|>\n")
    spans = lambda text, mask: [text[m.start:m.start + m.length] for m in mask]
    assert spans(one.chosen, one.chosen_mask) == ["good<|end|>\n", "<|end|>\n"]
    assert spans(one.rejected, one.rejected_mask) == ["bad<|end|>\n", "<|end|>\n"]
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == ("", "<|unknown|>\nalone<|end|>\n", "")


def test_likelihood_and_counts_match_plain_recursion(monkeypatch):
    monkeypatch.setattr(markov, "WINDOW", 4)
    rng = np.random.default_rng(0)
    start, move, emit = rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(5), 3)
    at, seen = np.array([0, 1, 5, 18]), rng.integers(0, 5, 18)
    got = markov.likelihood(seen, at, start, move, emit)
    for i in range(3):
        state = start * emit[:, seen[at[i]]]
        for x in seen[at[i] + 1:at[i + 1]]:
            state = (state @ move) * emit[:, x]
        assert got[i] == pytest.approx(math.log10(state.sum()))
    # Baum-Welch never lowers the likelihood.
    model, fits = (start, move, emit), []
    for _ in range(5):
        *counts, fit = markov.expected_counts(seen, at[:-1], np.diff(at), *model)
        fits.append(fit)
        model = tuple(x / x.sum(axis=-1, keepdims=True) for x in counts)
    assert fits == sorted(fits)


def test_scores_on_odd_rows(odd_docs, no_docs):
    learn = F.col("doc_id") != 5
    got = markov.score_texts(odd_docs, learn).collect()
    tokens = lambda t: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [None]
    rows = odd_docs.collect()
    known = Counter(w for r in rows if r.doc_id not in (None, 5) for w in tokens(r.text))
    total, distinct = sum(known.values()), len(known)
    want = sorted((len(tokens(r.text)), sum(known[w] > 0 for w in tokens(r.text)),
                   round(sum(math.log10((known[w] + 1) / (total + distinct + 1)) for w in tokens(r.text)), 6)) for r in rows)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert all(r.train_tokens == total and r.score < 0 for r in got)
    assert markov.score_texts(no_docs, learn).count() == 0


def test_model_beats_single_words_on_held_out_text(spark, data_dir):
    rows = markov.document_scores(spark, str(data_dir / "sf0.001")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > rows[1]


def test_shards_hold_every_source_in_proportion(spark, monkeypatch, odd_docs, no_docs):
    monkeypatch.setattr(sharding, "CELL_ROWS", 50)
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.concat(F.lit("s"), F.col("id") % 7)).alias("source"))
    rows = sharding.interleave_shards(docs).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (125, 126)
    for source in {r.source for r in rows}:
        share = Counter(r.shard for r in rows if r.source == source)
        assert max(share[k] for k in range(8)) - min(share[k] for k in range(8)) <= 2
    assert sorted(map(str, sharding.interleave_shards(odd_docs, 3).select(odd_docs.columns).collect())) == sorted(map(str, odd_docs.collect()))
    assert sharding.interleave_shards(no_docs).count() == 0


@pytest.mark.parametrize("block_bytes", [4 << 20, 150])
def test_benchmark_text_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    docs = [(i, random_text(rng, "abcd", rng.randrange(60))) for i in range(200)] + [(900, None), (901, "")]
    items = [(i, random_text(rng, "abcd", rng.choice([0, 3, 9, 10, 14]))) for i in range(20)] + [(50, None), (51, docs[3][1]), (52, docs[3][1])]
    found = decontaminate.find_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string"),
                                              spark.createDataFrame(items, "item_id long, text string")).collect()
    runs = {}
    for i, text in items:
        words = word_list(text)
        width = min(10, len(words))
        for k in range(len(words) - width + 1 if words else 0):
            runs.setdefault(tuple(words[k:k + width]), set()).add(str(i))
    texts = dict(docs)
    for row in found:
        words, hit, inside = word_list(texts[row.doc_id]), set(), set()
        for width in {len(r) for r in runs}:
            for k in range(len(words) - width + 1):
                if tuple(words[k:k + width]) in runs:
                    hit |= set(range(k, k + width))
                    inside |= runs[tuple(words[k:k + width])]
        assert {k for s in row.spans for k in range(s.start, s.start + s.words)} == hit
        assert {m.item_id for m in row.matches} == inside
        for m in row.matches:
            item = word_list(dict((str(i), t) for i, t in items)[m.item_id])
            assert words[m.start:m.start + m.words] == item[m.item_start:m.item_start + m.words]


def test_encoding_matches_the_library(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["aaaa aaaaaaa", "<|endoftext|>x<|startoftext|><|endoftext|>", "ΑΣ ΣΑΣ", "it's I'LL we'VE 'tis 3.14", "ab" * 500,
             "été 漢字かな \U0001f600", "a　b c\x1cd", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    for row in bpe.encode_texts(docs, path, decoded_col="decoded").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(no_docs, path).count() == 0


def test_languages_of_held_out_documents(spark, data_dir, odd_docs, no_docs):
    folder = str(data_dir / "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    judged = language_id.document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    got = language_id.identify_languages(odd_docs, odd_docs).collect()
    assert len(got) == odd_docs.count() and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in got if not (r.text or "").strip()} == {"und"}
    assert {r.lang_pred for r in language_id.identify_languages(odd_docs, no_docs).collect()} == {"und"}


def test_phrases_match_a_plain_parse():
    model = language_id.fit({"x": "abracadabra", "y": "banana bandana"})
    for text in ("abrabanana", "zzz", "cadabra nab", ""):
        raw = language_id.letters_only(text)
        for column, sample in enumerate((b"abracadabra", b"banana bandana")):
            phrases, at = 0, 0
            while at < len(raw):
                n = 1
                while at + n < len(raw) and raw[at:at + n + 1] in sample:
                    n += 1
                phrases, at = phrases + 1, at + n
            assert language_id.phrase_counts([raw, b"a"], model)[0, column] == phrases


def test_line_statistics_match_brute_force(odd_docs, no_docs):
    for row in line_rules.clean_documents(odd_docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert row.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
    assert line_rules.clean_documents(no_docs).count() == 0


def test_bad_lines_go(spark):
    good = "This line is a plain sentence that ends as it should."
    bad = ["Home | News | Sport | Contact", "All rights reserved.", "buy### now*** this%%% very&&& hour$$$"]
    rows = [(1, "\n".join([good, bad[0], "Another one says something else, and ends too."])), (2, "\n".join(bad * 2 + ["Ok then."]))]
    got = {r.doc_id: r for r in line_rules.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and got[1].cleaned == f"{good}\nAnother one says something else, and ends too."
    assert not got[2].kept and got[2].cleaned == "Ok then."


def test_license_detections(spark, odd_docs):
    rows = [(1, "Licensed under the Apache License, Version 2.0."), (2, "GNU Lesser General Public License v3, MIT License"),
            (3, "SPDX-License-Identifier: GPL-3.0-only"), (4, "a license to write"), (5, None)]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(d.label, d.form, d.start, d.words) for d in got[1].detections] == [("apache-2.0", "grant", 0, 8)]
    assert {d.label for d in got[2].detections} == {"lgpl-3.0", "mit"}
    assert [(m.label, m.start) for m in got[2].mentions] == [("gpl", 2), ("mit", 6)]
    assert [d.label for d in got[3].detections] == ["gpl-3.0"]
    assert not got[4].detections and got[5].n_words == 0
    assert len(license_scan.build_rules()) > 200
    assert license_scan.scan_licenses(odd_docs).count() == odd_docs.count()


def test_links_name_their_license_alone(spark):
    links = [(label, f"more at https://www.{link.replace(' ', '/')}") for label, (_, _, link) in license_scan.LICENSES.items()]
    found = license_scan.scan_licenses(spark.createDataFrame(links, "label string, text string")).collect()
    assert {r.label: [(d.label, d.form) for d in r.detections] for r in found} == {label: [(label, "link")] for label, _ in links}


def test_short_names_and_license_texts(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of "
    want = {
        "Licensed under CC BY-NC 4.0": [("cc-by-nc-4.0", "grant")], "released under the GPLv3.": [("gpl-3.0", "grant")],
        "see MPL 2.0": [("mpl-2.0", "notice")], "(LGPL v2.1)": [("lgpl-2.1", "title")], "Licensed under MIT": [("mit", "short grant")],
        "Licensed under the MIT License": [("mit", "grant")], "MIT is in Massachusetts; apache 2, epl 2-0, #cc0": [],
        "Permission is hereby granted, free of charge": [("mit", "text")], mit + "this software": [("mit", "text")],
        mit + "the Font Software": [("ofl-1.1", "text")], bsd + "...": [("bsd-2-clause", "text")],
        bsd + "... nor its contributors may be used to endorse or promote products derived from this software": [("bsd-3-clause", "text")],
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3": [("gpl-3.0", "text")],
    }
    found = license_scan.scan_licenses(spark.createDataFrame([(t,) for t in want], "text string")).collect()
    assert {r.text: [(d.label, d.form) for d in r.detections] for r in found} == want


def test_rules_need_only_words_of_their_matches():
    assert all(needed for rule in license_scan.build_rules() for needed in rule[3])
    assert license_scan.needed_words("(?:the )?a(?: (?:version |v ?)?2 0)?|no ?b(?:c)? licen[cs]e d(?:e|f) g") == [{"a"}, {"g"}]


def test_urls_match_a_plain_search(spark):
    rng = random.Random(5)
    hosts = ["net", "a.net", "b.a.net", "xa.net", "org", "a.org", "c.b.a.net", ""]
    rules = [url_filter.Rule(rng.choice(["allow", "block"]), h, p) for h in hosts[:-1] for p in ("/", "/x/", "/x/y") if rng.random() < 0.6]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x/1", "/x/y?q", "?x", "#/x/")] + [None, "no host", "HTTP://A.NET/x/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_filter.filter_urls(pages, rules, default="none").collect():
        fit = [r for r in rules if ("." + row.host).endswith("." + r.host) and row.path.startswith(r.path)]
        best = max(fit, key=lambda r: (len(r.host), len(r.path)), default=None)
        assert (row.rule, row.verdict) == ((best.host + best.path, best.verdict) if best else (None, "none"))


def test_page_verdicts_match_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
    assert sorted(map(tuple, url_filter.page_verdicts(spark, folder).collect()), key=str) == sorted(
        con.execute(url_filter.PAGE_VERDICTS_SQL).fetchall(), key=str)


def test_unlabelled_documents_stay(spark, odd_docs):
    import corpus_pipeline

    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_languages(spark, docs, "").select("text", "lang").collect()
    want = [r.text for r in docs.collect() if any(map(str.isalpha, r.text or ""))]
    assert sorted(r.text for r in kept) == sorted(want) and len(want) > 8
    assert all(r.lang is None for r in kept)


def test_stages_leave_own_columns_alone(spark, data_dir):
    """Columns that stages use names of themselves pass through all of them unchanged."""
    import corpus_pipeline

    folder = str(data_dir / "sf0.001")
    own = ("n_words", "kept", "cleaned", "score", "lang_pred", "spans", "matches", "row", "__row", "__text", "id", "words")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.concat(F.lit(c), "doc_id") for c in own})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = session.cut_lineage(stage(spark, docs, folder))
    rows = docs.collect()
    assert len(rows) > 50 and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in own)


def test_pipeline_stages(spark, odd_docs, data_dir):
    import corpus_pipeline

    folder = str(data_dir / "sf0.001")
    docs = odd_docs.select("doc_id", "text", "lang", "source", F.col("n_words").alias("n_chars"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    done = corpus_pipeline.run(spark, folder)
    assert 0 < done.count() < spark.read.parquet(f"{folder}/documents.parquet").count()
