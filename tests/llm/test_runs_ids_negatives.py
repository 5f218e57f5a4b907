"""Periodic runs, token files and hard negatives against brute-force versions and exact round trips.

All texts and vectors are made up for the tests.
"""

import collections
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.llm import negatives, periodic, token_files


def all_runs(words, shortest):
    """{(start, length): smallest period} by trying every period."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(shortest, 2 * period):
                runs.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    return runs


def repetitive_words(rnd):
    few = [f"w{i}" for i in range(rnd.choice([1, 2, 3, 30]))]
    words = []
    while len(words) < rnd.choice([0, 20, 200, 600]):
        if words and rnd.random() < 0.6:
            period = rnd.randint(1, min(len(words), rnd.choice([4, 30, 150])))
            words += (words[-period:] * 4)[:rnd.randint(period, 4 * period)]
        else:
            words += rnd.choices(few, k=rnd.randint(1, 40))
    return words


def test_runs_equal_brute_force(spark):
    rnd = random.Random(11)
    texts = [repetitive_words(rnd) for _ in range(120)]
    texts.append((["x", "y"] * 100 + ["x"]) * 2)  # each half has a shorter period of its own
    texts.append(["a" if bin(i).count("1") % 2 else "A" for i in range(2048)])  # no stretch three times in a row
    texts.append(["same"] * 3000)
    rows = [(i, " ".join(t), "x") for i, t in enumerate(texts)] + [(900, None, "x"), (901, "", "x"), (902, " \n", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(4)
    got = {r.doc_id: r for r in periodic.periodic_runs(table).collect()}
    assert all((got[i].runs, got[i].collapsed) == ([], "") for i in (900, 901, 902)) and len(got) == len(rows)
    for i, words in enumerate(texts):
        runs = all_runs(words, 12)
        assert [tuple(r) for r in got[i].runs] == sorted((s, n, p) for (s, n), p in runs.items())
        dropped = {at for (s, n), p in runs.items() for at in range(s + p, s + n)}
        assert got[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)
    assert periodic.periodic_runs(table.where("false")).count() == 0


def test_run_digests_name_the_longest_run(spark):
    text = "a b c " * 5 + "x " * 15 + "y"
    row = periodic.run_digests(periodic.periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 15, 3, 5000)
    none = periodic.run_digests(periodic.periodic_runs(spark.createDataFrame([(1, None)], "doc_id long, text string"))).first()
    assert none.n_runs == 0 and none.start is None and none.exponent_milli is None and len(none.runs_sha256) == 64


def test_packed_ids_come_back():
    rng = np.random.default_rng(3)
    for limit in (1, 2, 200, 50_000, 2**31, 2**32):
        ids = rng.integers(0, limit, 5_001, dtype=np.uint64)
        ids[rng.integers(0, len(ids), 50)] = 3
        for part in (ids[:0], ids[:1], ids[:7], ids):
            words, ends = token_files.pack(part, 1_000)
            blocks = np.split(words, ends)[:-1]
            sizes = [min(1_000, len(part) - at) for at in range(0, len(part), 1_000)]
            assert np.concatenate([part[:0], *map(token_files.unpack, blocks, sizes)]).tolist() == part.tolist()
    extreme = np.array([2**64 - 1, 15 << 60, 15 << 60, 0, 2**30 - 1, 2**30, 15 << 60], dtype=np.uint64)
    assert (token_files.unpack(token_files.pack(extreme)[0], 7) == extreme).all()
    assert len(token_files.pack(np.full(40_000, 17_000, dtype=np.uint64), 40_000)[0]) == 10_000


@pytest.fixture(scope="module")
def tokenizer_text():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_files_hold_all_documents_in_order(spark, tmp_path, tokenizer_text, monkeypatch):
    from tokenizers import Tokenizer

    rnd = random.Random(5)
    texts = [None, "", " ", "é 漢字 <|endoftext|>"] + [" ".join(rnd.choices(["tower", "Ünder", "12", "\n"], k=rnd.randint(1, 400))) for _ in range(60)]
    texts.append("long text " * 20_000)
    rows = [(7 * i % 65, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, "again", "x"), (3, "again", "x")]
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1000)
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    out = f"file://{tmp_path}/ids"
    manifest = token_files.write_token_files(table, out, tokenizer_text, 2, range_bytes=20_000, max_file_bytes=6_000)
    assert manifest.count() > 4 and not [f for f in os.listdir(tmp_path / "ids") if f.startswith(".ids")]
    encoder = Tokenizer.from_str(tokenizer_text)
    encoder.encode_special_tokens = True
    want = collections.Counter((i, (*encoder.encode(t or "", add_special_tokens=False).ids, 2)) for i, t, _ in rows)
    got = token_files.read_token_files(manifest, out).orderBy("start").collect()
    assert collections.Counter((r.doc_id, tuple(r.ids)) for r in got) == want
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
        start += len(r.ids)
    empty = token_files.write_token_files(table.where("false"), f"file://{tmp_path}/none", tokenizer_text, 2)
    assert token_files.read_token_files(empty, f"file://{tmp_path}/none").count() == 0


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(negatives, "ANCHORS_PER_GROUP", 7)
    rnd = random.Random(8)
    rows = [(i, [rnd.choice((-0.25, 0.0, 0.1, 0.30001, 0.9)) for _ in range(5)], rnd.randrange(3)) for i in range(200)]
    rows += [(210, None, 1), (220, [1.0, None, 0.0, 0.0, 0.0], 1), (230, [float("nan")] * 5, 1), (240, [0.5, 0.5], None),
             (250, [0.25, 0.5], 1), (260, [0.0] * 5, 2), (270, [], 0), (280, [0.3] * 5, 9), (100, *rows[100][1:])]
    table = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<float>, label int, score double")
    whole = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label)
             for i, v, label in rows if i not in (210, 220, 230, 240)}
    want = set()
    for anchor, (query, label) in whole.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, other) for i, (v, other) in whole.items() if i != anchor)
        for positive, i, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and -50 * positive <= -100 * x[0] <= -95 * positive][:3]
            want |= {(anchor, i, rank, x[1], -positive, -x[0]) for rank, x in enumerate(fits, 1)}
    got = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(want) and set(got) == want
    assert negatives.hard_negatives(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0
