"""Documents that hold passages of benchmark items, exact or lightly edited.

Windows as long as an item are compared with it by edit distance. A random walk
(CGK embedding) turns edit distance into Hamming distance, so that the walks of
similar strings agree at most places; bit samples of the walks are the keys of
repeated locality-sensitive hashing, with as many repeats as a trial on edited
copies of the items needs for the recall asked for. What shares a key is
verified by its exact edit distance. Windows are laid only where the text holds
as many unedited parts of an item as every passage within the distance must.

Long items are searched by stretches of up to ``STRETCH_BYTES``: the edits of a
passage can't exceed their share in all of them, and short walks stay in step.
Items too short for that filter are found by the intact parts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.tables import read_table, record_batch
from vitrina.llm.words import lower_bytes, text_bytes, text_slices

SEED_BYTES = 8
SAMPLED_PLACES = 4
STRETCH_BYTES = 400
MOST_REPEATS = 128
REPEATS_PER_WALK = 8
ITEMS_PER_PASS = 20_000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int32())])


def plain_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes with A-Z lower-cased and white space as single spaces, and n + 1 offsets."""
    raw, offsets = text_bytes(texts)
    raw = lower_bytes(raw)
    keep = np.ones(len(raw), dtype=bool)
    keep[1:] = (raw[1:] != 0x20) | (raw[:-1] != 0x20)
    return raw[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def edit_distance_within(item: bytes, text: bytes, most: int) -> int | None:
    """The least edit distance between ``item`` and any part of ``text``, if at most ``most``."""
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    everything, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = everything, 0, len(item)
    best = score
    for c in text:
        same = masks.get(c, 0)
        diagonal = ((same & up) + up ^ up | same | down) & everything
        right, left = down | ~(diagonal | up) & everything, up & diagonal
        score += bool(right & top) - bool(left & top)
        best = min(best, score)
        right, left = right << 1 & everything, left << 1 & everything
        up, down = left | ~(diagonal | right) & everything, right & diagonal
    return best if best <= most else None


class _BriefItems:
    """Items of which one of ``edits + 1`` parts of up to 8 bytes must be left intact.

    Items that allow no edit must stand in the text as whole words.
    """

    def __init__(self, items: list[tuple[int, bytes, int]]) -> None:
        self.items = items
        parts: dict[int, list[tuple[int, int, int]]] = {}
        for n, (_, item, edits) in enumerate(items):
            size = min(len(item) // (edits + 1), SEED_BYTES)
            for at in range(0, size * (edits + 1), size):
                parts.setdefault(size, []).append((int.from_bytes(item[at:at + size], "little"), n, at))
        self.parts = {size: [np.array(c, dtype=t) for c, t in zip(zip(*sorted(p)), (np.uint64, np.int64, np.int64))]
                      for size, p in parts.items()}

    def find(self, raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        if not self.items or not len(raw):
            return
        grams = np.ndarray((len(raw),), dtype="<u8", buffer=raw.tobytes() + bytes(SEED_BYTES), strides=(1,))
        found: dict[tuple[int, int], int] = {}
        for size, (values, numbers, places) in self.parts.items():
            here = grams & np.uint64((1 << 8 * size) - 1)
            first, last = (np.searchsorted(values, here, side=s) for s in ("left", "right"))
            for at in np.flatnonzero(last > first).tolist():
                text = int(np.searchsorted(offsets, at, side="right")) - 1
                for part in range(first[at], last[at]):
                    (i, item, edits), start = self.items[numbers[part]], at - int(places[part])
                    low, high = int(offsets[text]), int(offsets[text + 1])
                    if found.get((text, i)) == 0:
                        continue
                    if edits:
                        distance = edit_distance_within(item, raw[max(start - edits, low):min(start + len(item) + edits, high)].tobytes(), edits)
                    else:
                        around = b" " * (start == low) + raw[max(start - 1, low):min(start + len(item) + 1, high)].tobytes() + b" "
                        distance = 0 if around.startswith(b" " + item + b" ") else None
                    if distance is not None:
                        found[text, i] = min(distance, found.get((text, i), distance))
        for (text, i), distance in found.items():
            yield text, i, distance


class BenchmarkIndex:
    """Items, the parts of them that must survive, and their keys in every repeat."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, most_edits: float, recall: float, seed: int = 5):
        raw, offsets = plain_bytes(texts)
        spelled = [raw[a:b].tobytes().strip() for a, b in zip(offsets[:-1], offsets[1:])]
        self.ids, self.whole = ids, spelled
        self.whole_edits = [int(len(x) * most_edits) for x in spelled]
        brief = [0 < len(x) < SEED_BYTES * (edits + 1) for x, edits in zip(spelled, self.whole_edits)]
        self.brief = _BriefItems([(i, x, self.whole_edits[i]) for i, x in enumerate(spelled) if brief[i]])
        cuts = {i: np.linspace(0, len(x), -(-len(x) // STRETCH_BYTES) + 1).astype(np.int64).tolist()
                for i, x in enumerate(spelled) if x and not brief[i]}
        self.item_of = np.array([i for i, at in cuts.items() for _ in at[1:]], dtype=np.int64)
        self.begins = np.array([a for at in cuts.values() for a in at[:-1]], dtype=np.int64)
        # From here on, an item is a stretch of one.
        self.items = [spelled[i][a:b] for i, at in cuts.items() for a, b in zip(at, at[1:])]
        self.lengths = np.array([len(x) for x in self.items], dtype=np.int64)
        # An edit spoils one of the separate parts, so at least parts - edits of them survive.
        parts = self.lengths // SEED_BYTES
        self.edits = np.minimum((self.lengths * most_edits).astype(np.int64), parts - 1)
        self.intact = parts - self.edits
        parts = [(int.from_bytes(x[at:at + SEED_BYTES], "little"), i, at) for i, x in enumerate(self.items)
                 for at in range(0, len(x) - SEED_BYTES + 1, SEED_BYTES)]
        parts.sort()
        self.seeds = np.array([p[0] for p in parts], dtype=np.uint64)
        self.seed_items, self.seed_places = (np.array([p[n] for p in parts], dtype=np.int64) for n in (1, 2))
        self.filter = np.zeros(1 << 20, dtype=bool)
        self.filter[self.seeds * _SPREAD >> np.uint64(44)] = True
        self.width = int(self.lengths.max(initial=0)) + 1
        random = np.random.default_rng(seed)
        walks = -(-MOST_REPEATS // REPEATS_PER_WALK)
        self.moves = random.integers(0, 2, (walks, 2 * self.width, 256), dtype=np.uint8)
        self.moves[:, :, 0] = 0
        self.places = random.random((MOST_REPEATS, SAMPLED_PLACES))
        self.repeats = MOST_REPEATS
        if self.items:
            self.keys = self.hashed(self._padded(self.items), np.arange(len(self.items)))
            self.repeats = self._needed(recall, random)

    def _padded(self, windows: list[bytes]) -> np.ndarray:
        return np.array([list(x[:self.width - 1].ljust(self.width, b"\0")) for x in windows], dtype=np.uint8)

    def hashed(self, windows: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Keys [window, repeat] of windows laid for ``items``: bytes met at sampled steps of the walks."""
        flat, rows = windows.ravel(), np.arange(len(windows)) * self.width
        places = (self.places[:self.repeats, :, None] * (2 * self.lengths[items])).astype(np.int64)
        keys = np.zeros((len(windows), self.repeats), dtype=np.uint32)
        steps = 2 * int(self.lengths[items].max(initial=0))
        for walk in range(-(-self.repeats // REPEATS_PER_WALK)):
            at, seen = np.zeros(len(windows), dtype=np.int64), np.zeros((steps, len(windows)), dtype=np.uint8)
            for step in range(steps):
                seen[step] = flat[rows + at]
                at += self.moves[walk, step][seen[step]]
            for repeat in range(walk * REPEATS_PER_WALK, min((walk + 1) * REPEATS_PER_WALK, self.repeats)):
                for place in places[repeat]:
                    keys[:, repeat] = keys[:, repeat] << np.uint32(8) | seen[place, np.arange(len(windows))]
        return keys

    def _needed(self, recall: float, random: np.random.Generator) -> int:
        """Repeats that find the wanted share of copies with as many edits as allowed."""
        copies, of = [], random.permutation(np.repeat(np.arange(len(self.items)), 4))[:2_000]
        for i in of:
            text = bytearray(self.items[i])
            for _ in range(self.edits[i]):
                at, kind = int(random.integers(len(text))), random.integers(3)
                text[at:at + (kind != 0)] = b"" if kind == 2 else bytes([self.items[i][random.integers(self.lengths[i])]])
            copies.append(bytes(text))
        self.trial = hit = (self.hashed(self._padded(copies), of) == self.keys[of]).cumsum(axis=1).astype(bool).mean(axis=0)
        return int(np.argmax(hit >= recall)) + 1 if (hit >= recall).any() else MOST_REPEATS

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(text, item, edit distance) of all items in the texts."""
        raw, offsets = plain_bytes(texts)
        yield from self.brief.find(raw, offsets)
        if len(raw) < SEED_BYTES or not self.items:
            return
        grams = np.ndarray((len(raw) - SEED_BYTES + 1,), dtype="<u8", buffer=raw.tobytes(), strides=(1,))
        at = np.flatnonzero(self.filter[grams * _SPREAD >> np.uint64(44)])
        first, last = (np.searchsorted(self.seeds, grams[at], side=s) for s in ("left", "right"))
        many = last - first
        seed = np.repeat(first - (np.cumsum(many) - many), many) + np.arange(many.sum())
        at, item = np.repeat(at, many), self.seed_items[seed]
        text = np.searchsorted(offsets, at, side="right") - 1
        start = at - self.seed_places[seed]
        order = np.lexsort((start, item, text))
        text, item, start = text[order], item[order], start[order]
        # Keep runs of enough parts whose places in the item agree but for the edits.
        runs_to = np.arange(len(text)) + self.intact[item] - 1
        ends = np.minimum(runs_to, max(len(text) - 1, 0))
        runs = np.flatnonzero((runs_to < len(text)) & (text[ends] == text) & (item[ends] == item)
                              & (start[ends] - start <= 2 * self.edits[item]))
        covered = np.zeros(len(text) + 1, dtype=np.int64)
        np.add.at(covered, runs, 1)
        np.add.at(covered, runs_to[runs] + 1, -1)
        windows = np.stack([text, item, start], axis=1)[covered[:-1].cumsum() > 0]
        windows = windows[(np.diff(windows, axis=0, prepend=-1 - self.width) != 0).any(axis=1)]
        # A window may begin before its text by no more than the edits allowed.
        text, item, start = windows.T
        inside = ((start >= offsets[text] - self.edits[item])
                  & (start + self.lengths[item] <= offsets[text + 1] + self.edits[item]))
        padded = np.concatenate([raw, np.zeros(self.width, np.uint8)])
        found: dict[tuple[int, int], int] = {}
        tried: dict[tuple[int, int], list[int]] = {}
        windows = windows[inside]
        for part in range(0, len(windows), 4_096):
            text, item, start = windows[part:part + 4_096].T
            begin = np.maximum(start, offsets[text])
            bytes_here = padded[begin[:, None] + np.arange(self.width)]
            bytes_here[np.arange(self.width) >= np.minimum(self.lengths[item], offsets[text + 1] - begin)[:, None]] = 0
            alike = (self.hashed(bytes_here, item) == self.keys[item, :self.repeats]).any(axis=1)
            for t, i, s in zip(text[alike].tolist(), item[alike].tolist(), (start[alike] - self.begins[item[alike]]).tolist()):
                i = int(self.item_of[i])
                k, item_text = self.whole_edits[i], self.whole[i]
                # The stretches of a passage lie within its edits of one another.
                if found.get((t, i)) == 0 or any(abs(s - other) <= k for other in tried.get((t, i), ())):
                    continue
                slack = k
                if len(item_text) > STRETCH_BYTES:
                    tried.setdefault((t, i), []).append(s)
                    slack = 2 * k
                window = raw[max(s - slack, offsets[t]):max(min(s + len(item_text) + slack, offsets[t + 1]), offsets[t])].tobytes()
                distance = 0 if item_text in window else edit_distance_within(item_text, window, k)
                if distance is not None:
                    found[t, i] = min(distance, found.get((t, i), distance))
        for (t, i), distance in found.items():
            yield t, i, distance


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, most_edits: float = 0.1,
                       recall: float = 0.99) -> DataFrame:
    """doc_id, item_id and edit distance for every document that holds a benchmark item.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. A passage
    counts if at most ``most_edits`` of the item's bytes were edited, case and
    runs of white space aside. Edited passages are found with a chance of at
    least ``recall``, exact ones always. Items that allow no edit must stand in the
    text as whole words. Null and empty texts and items match nothing. Items are compared in groups of bounded size, each in
    one pass over the documents.
    """
    found = None
    for index in _indexes(benchmark, most_edits, recall):
        def find(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text"):
                if rows := list(index.find(batch.column("text"))):
                    text, item, distance = zip(*rows)
                    yield record_batch(_FOUND, doc_id=batch.column("doc_id").take(pa.array(text)),
                                       item_id=index.ids[list(item)], distance=list(distance))

        part = documents.selectExpr("cast(doc_id AS long) doc_id", "text").mapInArrow(
            find, "doc_id long, item_id long, distance int")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, most_edits: float = 0.1,
                      recall: float = 0.99) -> DataFrame:
    """``documents``, all columns, without the rows that hold a passage as in ``benchmark_passages``.

    Documents with a null or empty text stay. Items of fewer than 8 bytes, which
    common words may equal by chance, remove nothing.
    """
    for index in _indexes(benchmark.where(F.octet_length(F.trim("text")) >= SEED_BYTES), most_edits, recall):
        def keep(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text"):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[text for text, _, _ in index.find(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents


def _indexes(benchmark: DataFrame, most_edits: float, recall: float) -> Iterator[BenchmarkIndex]:
    """An index for each group of at most about ``ITEMS_PER_PASS`` items."""
    groups = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    for group in range(groups):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).where(
            "item_id IS NOT NULL AND text IS NOT NULL").selectExpr("cast(item_id AS long) item_id", "text").toArrow()
        yield BenchmarkIndex(items["item_id"].to_numpy(), items["text"].combine_chunks(), most_edits, recall)


def run_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
