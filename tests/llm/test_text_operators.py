"""Text operators against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for the tests. They hold nulls, empty and long texts, ties
and repeated rows; the tables have extra columns whose names clash with results.
"""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from vitrina.llm import (decontaminate, jaccard, language_model, lines, search, sharding, token_counts, toxicity,
                         unigram, warc)
from vitrina.llm.components import connected_components
from vitrina.llm.pieces import Vocabulary

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    words = ["".join(rnd.choices("aeiou rstlné", k=rnd.randint(1, 7))).strip() or "x" for _ in range(300)]
    made = [" ".join(rnd.choices(words, k=rnd.randint(1, 120))) for _ in range(60)]
    near = [t.replace(" ", "\n", 1) + (" end" if i % 2 else "") for i, t in enumerate(made[:20])]
    common = "A line that many documents share\n"
    return [None, "", " \n\t", "one", "ONE", "two words", *made, *near, *[common + t for t in made[20:40]], common * 3,
            " ".join(rnd.choices(words, k=20_000)), "▁ 漢字 \U0001f600  double", *made[:5]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, score string, keep string").repartition(5)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def test_shards_are_even_and_slots_gapless(spark, texts, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    rows = sharding.run_size_balanced_shards(spark, path, shards=3).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(s - sum(sizes.values()) / 3) <= max(r.size for r in rows) for s in sizes.values())


def test_similar_groups_equal_brute_force(documents, texts, empty):
    for size, percent in ((3, 90), (5, 80), (2, 40)):
        sets = []
        for t in texts:
            w = WORDS.findall((t or "").translate(LOWER))
            sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
        group = list(range(len(sets)))
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = [low if g == high else g for g in group]
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(documents, size, percent).collect()}
        assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert jaccard.similar_groups(empty, 3, 90).count() == 0


def test_families_above_a_tasks_limit_give_the_same_groups(documents, monkeypatch):
    whole = sorted(jaccard.similar_groups(documents, 3, 50).collect())
    monkeypatch.setattr(jaccard, "ROWS_PER_TASK", 3)
    monkeypatch.setattr(jaccard, "GRAMS_PER_TASK", 200)
    assert sorted(jaccard.similar_groups(documents, 3, 50).collect()) == whole


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (901, 900), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}


def test_repeated_lines(documents, texts, empty):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = collections.defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, t in enumerate(texts):
        every = (t or "").split("\n")
        kept = [x for x in every if len(key(x)) < 10 or min(holders[key(x)]) == i]
        want[i] = ("\n".join(kept), len(every), len(every) - len(kept))
    got = lines.keep_lines(documents, lines.line_bitmaps(documents)).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == want
    assert lines.drop_repeated_lines(documents).columns == documents.columns
    assert lines.drop_repeated_lines(empty).count() == 0


def test_archives_give_back_what_was_written(spark, tmp_path):
    pages = [(1, "http://a", "x"), (2, None, None), (3, "http://b\r\nX: 1", "x"), (4, "u", ""), (5, "é", "ü" * 3000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    names = []
    for run in ("one", "two"):
        out = f"file://{tmp_path}/{run}"
        manifest = warc.write_archives(table, out, range_bytes=1000, max_file_bytes=900)
        rows = {r.page_id: r for r in warc.read_archives(manifest, out, with_html=True).collect()}
        names.append({f: hashlib.sha1((tmp_path / run / f).read_bytes()).hexdigest() for f in os.listdir(tmp_path / run)
                      if f.endswith(".gz") and not f.startswith(".")})
    assert names[0] == names[1]
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None)}
    assert rows[5].html == "ü" * 3000 and rows[3].payload_bytes == 1


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ROWS", 8)
    monkeypatch.setattr(search, "SHARD_ROWS", 40)
    rnd = random.Random(2)
    rows = [(i, [rnd.choice((-0.5, 0.1, 0.30001)) for _ in range(4)]) for i in range(130)]
    rows += [(200, None), (300, [1.0, None, 0.0, 0.0]), (400, [float("nan")] * 4), (500, [0.25, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    import numpy as np
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows if i not in (200, 300, 400)}
    got = collections.defaultdict(list)
    for r in search.top_products(table, table.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert set(got) == {0, 100, 500}
    for q, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert found == [(i, -s) for s, i in scores[:10]]


def test_toxicity_is_learned(spark, empty):
    rnd = random.Random(7)
    clean = ["river", "stone", "green", "window", "paper", "quiet", "morning", "table", "cloud", "winter"]
    rows = []
    for i in range(400):
        words = rnd.choices(clean, k=rnd.randint(5, 80))
        if i % 4 == 0:  # made-up insults, misspelt in the last hundred texts
            words[rnd.randrange(len(words))] = "blorgface" + ("s" if i >= 300 else "")
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id < 300"))
    got = {r.doc_id: r.score for r in toxicity.score_documents(table.where("doc_id >= 300"), model).collect()}
    assert sum((s >= 0.5) == (i % 4 == 0) for i, s in got.items()) >= 95
    assert toxicity.drop_toxic(empty, model).count() == 0
    assert 0 <= toxicity.score_documents(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first().score < 0.5


@pytest.mark.parametrize("toxic, clean, insults", [(400, 400, 40), (30, 1_500, 3)])
def test_toxicity_of_varied_insults_and_of_a_rare_class_is_learned(toxic, clean, insults):
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdefghilmnoprstu", k=rnd.randint(2, 8))) for _ in range(500)]
    rude = ["".join(rnd.choices("jkqvwxyz", k=8)) for _ in range(insults)]  # made-up insults

    def text(label):
        made = rnd.choices(words, k=rnd.randint(10, 60))
        if label:
            made[rnd.randrange(len(made))] = rnd.choice(rude)
        return " ".join(made)

    labels = np.repeat([1, 0], [toxic, clean])
    model = toxicity.train(pa.array([text(t) for t in labels]), labels, toxic / (toxic + clean))
    assert (model.score(pa.array([text(1) for _ in range(200)])) >= 0.5).mean() >= 0.9
    assert (model.score(pa.array([text(0) for _ in range(200)])) >= 0.5).mean() <= 0.05


def test_benchmark_passages_are_found(spark, empty):
    rnd = random.Random(9)
    words = ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 9))) for _ in range(2_000)]
    items = [(i, " ".join(rnd.choices(words, k=25))) for i in range(30)] + [(98, None), (99, "short")]
    rows, want = [(1000, None), (1001, "")], set()
    for i, text in items[:30]:
        edited = list(text)
        for _ in range(len(text) // 20):
            edited[rnd.randrange(len(edited))] = "z"
        for n, passage in enumerate((text, text.upper().replace(" ", "\n "), "".join(edited))):
            rows.append((i * 3 + n, " ".join(rnd.choices(words, k=200)) + " " + passage + " and so on"))
            want.add((i * 3 + n, i))
    rows += [(2000 + i, " ".join(rnd.choices(words, k=300))) for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_passages(table, benchmark).collect()}
    assert got <= want and len(got) >= 0.98 * len(want)
    assert decontaminate.benchmark_passages(empty, benchmark).count() == 0


@pytest.mark.parametrize("size", [5, 12, 23, 45, 400, 2_000, 10_000])
def test_edited_passages_of_any_length_are_found(size):
    """With a tenth of the item edited, no word of the item's own alphabet being near it otherwise."""
    rnd = random.Random(size)

    def prose(length, letters):
        made = ""
        while len(made) < length:
            made += "".join(rnd.choices(letters, k=rnd.randint(2, 9))) + " "
        return made[:length - 1] + letters[0]

    items, texts = [prose(size, "abcdefghijk") for _ in range(12)], []
    for item in items * 4:
        edited = list(item)
        for _ in range(size // 10):
            at, kind = rnd.randrange(len(edited)), rnd.randrange(3)
            edited[at:at + (kind != 0)] = [] if kind == 2 else ["z"]
        texts.append(prose(300, "nopqrst") + " " + "".join(edited) + " " + prose(300, "nopqrst"))
    index = decontaminate.BenchmarkIndex(np.arange(12), pa.array(items), 0.1, 0.99)
    found = {(text, item) for text, item, _ in index.find(pa.array([*texts, prose(5_000, "nopqrst"), "", None]))}
    assert sum((i, i % 12) in found for i in range(48)) >= 47 and max(text for text, _ in found) < 48


def test_language_model(documents, texts, empty):
    from pyspark.sql import functions as F

    scored, model = language_model.score_texts(documents, F.col("doc_id") % 5 != 1)
    tokens = {i: [*WORDS.findall((t or "").translate(LOWER)), None] for i, t in enumerate(texts)}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in scored.collect()}
    assert (model.tokens, model.words) == (n, v) and len(rows) == len(texts)
    for i, ws in tokens.items():
        assert (rows[i].n_tokens, rows[i].n_known) == (len(ws), sum(counts[w] > 0 for w in ws))
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + .5) / (n + .5 * (v + 1))) for w in ws))
    assert language_model.score_texts(empty, F.lit(True))[0].count() == 0


def test_language_model_learns_from_context(spark):
    from pyspark.sql import functions as F

    rnd, rows = random.Random(1), []
    for i in range(300):
        words = [rnd.randrange(50)]
        while len(words) < 40:  # each word allows two successors
            words.append((words[-1] * 7 + rnd.randrange(2)) % 50)
        rows.append((i, " ".join(f"w{w}" for w in words)))
    scored, _ = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 1)
    held = scored.where("doc_id % 5 = 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.5 * held[1]


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_pieces_decode_to_the_text_and_match_counts(documents, texts, empty, model_file):
    codec = unigram.default_codec(model_file)
    encoded = unigram.encode_texts(documents, codec)
    assert {r.doc_id: r.text for r in unigram.decode_pieces(encoded, codec).collect()} == dict(enumerate(texts))
    lengths = {r.doc_id: len(r.piece_ids or []) for r in encoded.collect()}
    counted = token_counts.count_tokens(documents, Vocabulary(model_file)).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == lengths
    assert unigram.encode_checked(empty, codec).count() == 0


def test_segmentation_is_the_best_also_without_spaces(model_file):
    vocabulary, codec = Vocabulary(model_file), unigram.default_codec(model_file)
    score = {vocabulary.surface[i].replace("▁", " "): vocabulary.scores[i] for i in vocabulary.usable}
    rnd = random.Random(7)
    # Made-up texts: unspaced common and rare characters, encoded data, one repeated letter, words.
    made = ["".join(rnd.choices("的一是不了人我在有他这中大来上国", k=50_000)), "".join(map(chr, rnd.choices(range(0x4E00, 0x9FFF), k=3000))),
            "".join(rnd.choices("ABCXYZabcdexyz0189+/", k=3000)), "a" * 300, "".join(rnd.choices("the cat\n  sat é漢", k=3000)), "x"]
    encoded = codec.encode(pa.array(made))
    assert codec.decode(encoded).to_pylist() == made
    for text, pieces in zip(made, encoded.to_pylist()):
        text, best = " " + text, [0.0]
        for end in range(1, len(text) + 1):
            fits = [best[a] + score[text[a:end]] for a in range(max(0, end - vocabulary.longest), end) if text[a:end] in score]
            best.append(max([*fits, best[-1] + vocabulary.unknown_score] if text[end - 1] not in score else fits))
        spelled = set(vocabulary.byte_ids.tolist())
        unknown = sum(c not in score for c in text)
        got = sum(vocabulary.scores[p] for p in pieces if p not in spelled) + unknown * vocabulary.unknown_score
        assert got == pytest.approx(best[-1])


def test_search_skips_blocks_that_cannot_win(monkeypatch):
    rng = np.random.default_rng(3)
    # Ten tight groups of vectors, laid out group by group.
    rows = np.floor(1024 * (np.repeat(np.eye(10), 1024, axis=0) + rng.normal(0, 0.02, (10_240, 10))))
    ids, starts, scored = np.arange(len(rows)), np.arange(0, len(rows), search.BLOCK_ROWS), []
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    products = search.inner_products
    monkeypatch.setattr(search, "inner_products", lambda part, query: scored.append(len(part)) or products(part, query))
    for i in range(0, len(rows), 1000):
        scored.clear()
        top, found = search.best_in_blocks(ids, rows, i, rows[i], 10, high, low)
        every = products(rows, rows[i])
        best = sorted((-s, j) for j, s in enumerate(every.tolist()) if j != i)[:10]
        assert list(zip((-top).tolist(), found.tolist())) == best
        assert sum(scored) <= len(rows) / 5
