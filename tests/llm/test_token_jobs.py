"""Merkle manifest, token files and tokenizer alignment against plain Python versions; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow.llm import merkle, token_alignment, token_files

TEXTS = [None, "", " ", "  two  spaces ", "One", "a\n b\n\nc", "Été 漢字 \U0001f600 end.", "the the the cat's 1234 hats!", "x" * 3000,
         "ends with <|endoftext|> inside", "already ▁ marked", "<s> plain </s>", "the cat sat. " * 400, "the the the cat's 1234 hats!"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def docs(spark):
    rows = [(i, t, ("en", None, "fr")[i % 3], None if i == 4 else "s", i, "own") for i, t in enumerate(TEXTS)]
    rows += [(None, "no id", "en", "s", 1, "own"), rows[3], rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, node string")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """Top hash of ``nodes`` and the siblings of each on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for k, i in enumerate(at):
            paths[k].append(("".join(runs[i // 8][:i % 8]), "".join(runs[i // 8][i % 8 + 1:])))
            at[k] = i // 8
        nodes = [sha("".join(r)) for r in runs]
    return nodes[0], paths


def check_manifest(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r["lang"], []).append(r)
    keys = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    tops = {}
    for k in keys:
        groups[k].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["leaf"]))
        tops[k] = climb([r["leaf"] for r in groups[k]])
    root, upper = climb([tops[k][0] for k in keys])
    for k, rest in zip(keys, upper):
        for r, path in zip(groups[k], tops[k][1]):
            assert (r["subroot"], r["root"]) == (tops[k][0], root)
            proofs = {sha("".join(a + b for a, b in p + rest)) for q, p in zip(groups[k], tops[k][1]) if q["leaf"] == r["leaf"]}
            assert r["proof_sha256"] in proofs


def test_manifest_matches_plain_tree(docs):
    got = merkle.verify_documents(docs.withColumn("received", F.regexp_replace("text", "cat", "dog")), "received")
    langs = {r["doc_id"]: r["lang"] for r in docs.collect()}
    rows = [{**r.asDict(), "lang": langs[r["doc_id"]]} for r in got.collect()]
    assert len(rows) == docs.count()
    check_manifest(rows)
    assert {r["doc_id"] for r in rows if not r["verified"]} == {i for i, t in enumerate(TEXTS) if t and "cat" in t}


def test_leaf_spells_out_its_values(docs):
    row = docs.where("doc_id = 4").select(merkle.row_hash(*[F.col(c) for c in merkle.DOCUMENT_FIELDS]).alias("h")).first()
    assert row["h"] == sha("1:4" + "-" + "-" + "1:4" + "3:One")


@pytest.mark.parametrize("rows", [1, 8, 9, 513, 4700])
def test_manifest_of_many_rows(spark, rows):
    """Trees of one leaf, of one full run, and of more leaves than one and than several blocks hold."""
    leaves = spark.range(rows).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("leaf"))
    proven = merkle.prove(leaves, "lang", "doc_id", "leaf")
    got = proven.withColumns({"proof_sha256": merkle.path_digest(F.col("path")), "back": merkle.folded(F.col("leaf"), F.col("path"))}).collect()
    assert len(got) == rows and all(r["back"] == r["root"] for r in got)
    check_manifest([r.asDict() for r in got])


def test_empty_tables(docs):
    none = docs.limit(0)
    assert merkle.verify_documents(none.withColumn("received", F.col("text")), "received").collect() == []
    assert token_files.encode_documents(none, vocabulary("byte_bpe_50k.json")).collect() == []
    assert token_alignment.align_tokenizers(none, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).collect() == []


def test_ranks_survive_packing():
    rng = np.random.default_rng(5)
    size = rng.integers(0, 9, 200)
    ranks = rng.choice([0, 1, 255, 256, 65535, 65536, 2 ** 31], int(size.sum())).astype(np.uint32)
    control, quads, data, ends = token_files.pack(ranks, np.concatenate([[0], np.cumsum(size)]))
    assert ends[-1] == len(data) == sum(0 if r == 0 else 1 if r < 256 else 2 if r < 65536 else 4 for r in ranks.tolist())
    assert (token_files.unpack(control, quads, data, size) == ranks).all()


@pytest.mark.parametrize("slice_bytes", [8 << 20, 64])
def test_token_files_return_what_the_library_encodes(docs, tmp_path, monkeypatch, slice_bytes):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SLICE_BYTES", slice_bytes)
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    encoded = token_files.encode_documents(docs, vocabulary("byte_bpe_50k.json"), end_id=2)
    token_files.write_token_files(encoded, str(tmp_path / "files"))
    got = sorted(token_files.read_token_files(docs.sparkSession, str(tmp_path / "files")).collect(), key=lambda r: r["start"])
    want = [(r["doc_id"], np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in docs.collect()]
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r["doc_id"], bytes(r["ids"])) for r in got), key=key) == sorted(want, key=key)
    ids = [r["doc_id"] for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got]).tolist()[:-1]]


def test_empty_token_files(docs, tmp_path):
    encoded = token_files.encode_documents(docs.limit(0), vocabulary("byte_bpe_50k.json"))
    token_files.write_token_files(encoded, str(tmp_path / "files"))
    assert token_files.read_token_files(docs.sparkSession, str(tmp_path / "files")).collect() == []


def test_common_ends_match_a_set():
    rng = np.random.default_rng(3)
    for share in (0.2, 0.9, 1.0):
        a, b = (np.append(np.flatnonzero(rng.random(500) < share), 500) for _ in range(2))
        shared = sorted(set(a.tolist()) & set(b.tolist()))
        cut_a, cut_b = token_alignment.common_ends(a, b)
        assert a[cut_a - 1].tolist() == b[cut_b - 1].tolist() == shared


def plain_alignment(rows):
    """Groups and links of whole texts by comparing all ends, and the documents that hold each linked pair."""
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f, open(vocabulary("piece_bpe_32k.model"), "rb") as g:
        a, a_bytes, b, b_bytes = token_alignment._vocabularies(f.read(), g.read())
    found, held = [], Counter()
    for r in rows:
        text = (" " + (r["text"] or "")).encode()
        left, right = a.encode(" " + (r["text"] or ""), add_special_tokens=False).ids, b.encode(r["text"] or "")
        if not r["text"] or not b"".join(a_bytes[i] for i in left) == text == b"".join(b_bytes[i] for i in right):
            found.append((r["doc_id"], None))
            continue
        ends_a, ends_b = (np.cumsum([len(t[i]) for i in ids]).tolist() for t, ids in ((a_bytes, left), (b_bytes, right)))
        cuts = [0, *sorted(set(ends_a) & set(ends_b))]
        groups = [[[i for i, e in zip(ids, ends) if lo < e <= hi] for ids, ends in ((left, ends_a), (right, ends_b))] for lo, hi in zip(cuts, cuts[1:])]
        links = [(i, j) for i, s, e in zip(left, [0, *ends_a], ends_a) for j, t, u in zip(right, [0, *ends_b], ends_b) if s < u and t < e]
        held.update(set(links))
        found.append((r["doc_id"], (len(left), len(right), groups, links)))
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    for key, x in found:
        if x is None:
            yield key, 0, 0, 0, 0, 0, 0, ""
        else:
            spelled = ";".join("|".join(",".join(map(str, side)) for side in g) for g in x[2])
            yield key, x[0], x[1], len(x[2]), len(x[3]), sum(held[p] == most[p[0]] for p in x[3]), sum(held[p] for p in x[3]), sha(spelled)


@pytest.mark.parametrize("slice_bytes", [6 << 20, 64])
def test_alignment_matches_plain_comparison(docs, monkeypatch, slice_bytes):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", slice_bytes)
    got = token_alignment.align_tokenizers(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_alignment(docs.collect()), key=str)
    assert {r["doc_id"] for r in got if not r["n_a"]} == {0, 1, 10}
