"""Groups of documents whose sets of word n-grams are nearly equal.

Two sets can only be as similar as asked if they share one of their rarest
n-grams, so only a prefix of each set, in rare-first order, is looked up.
Documents that meet there are compared by their lengths, by the place of the
shared n-gram in both, and by how their other n-grams spread over the range of
hashes, which bounds the overlap. The pairs that pass make small families; the
texts of a family come together in one task, which verifies each pair once and
leaves out pairs that other links have connected. Results are components, so
large groups of copies never turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.components import connected_components, join_labels
from vitrina.llm.pieces import ragged
from vitrina.llm.tables import read_table, record_batch, stored
from vitrina.llm.words import mix, text_slices, word_hashes

RARITY_BITS = 22
RARITY_BLOCK = 1 << 16
RANGES = 128
ROWS_PER_TASK = 50_000
GRAMS_PER_TASK = 4_000_000
_RARITY = pa.schema([("block", pa.int32()), ("counts", pa.binary())])
_SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("high", pa.int64()), ("low", pa.int64()),
                   ("prefix", pa.binary()), ("ranges", pa.binary())])
_POSTINGS = pa.schema([("gram", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32())])
_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def gram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams; a shorter text is one n-gram."""
    hashes, first = word_hashes(texts)
    grams = hashes.copy()
    for i in range(1, words):
        grams[:len(grams) - i] = mix(grams[:len(grams) - i] * np.uint64(3)) + hashes[i:]
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(mix(grams[a:b - words + 1])))
        elif b > a:
            whole = np.full(1, b - a, dtype=np.uint64)
            for i in range(a, b):
                whole = mix(whole * np.uint64(5) + hashes[i:i + 1])
            sets.append(whole)
        else:
            sets.append(hashes[:0])
    return sets


def prefix_length(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of a set's n-grams two similar sets can't both do without."""
    return n - -(-n * percent // 100) + 1


def least_overlap(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    return -(-percent * (n + m) // (100 + percent))


def _rarity(documents: DataFrame, words: int) -> np.ndarray:
    """How often n-grams occur, added up over ranges of their hashes, in fine logarithmic steps.

    The ranges are many but fixed in number; they only set the order of n-grams,
    and any order gives the same result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RARITY_BITS, dtype=np.int64)
        for batch in text_slices(batches, "text"):
            grams = np.concatenate(gram_sets(batch.column("text"), words))
            counts += np.bincount((grams >> np.uint64(64 - RARITY_BITS)).astype(np.int64), minlength=len(counts))
        for block, part in enumerate(counts.reshape(-1, RARITY_BLOCK)):
            if part.any():
                yield record_batch(_RARITY, block=[block], counts=[pa.compress(part.tobytes(), "zstd", asbytes=True)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                part = np.frombuffer(pa.decompress(counts, RARITY_BLOCK * 8, "zstd", asbytes=True), dtype=np.int64)
                totals[block] = totals.get(block, 0) + part
        for block, total in totals.items():
            yield record_batch(_RARITY, block=[block], counts=[(np.log2(total + 1) * 1024).astype(np.uint16).tobytes()])

    ranks = np.zeros((1 << RARITY_BITS) // RARITY_BLOCK * RARITY_BLOCK, dtype=np.uint16).reshape(-1, RARITY_BLOCK)
    blocks = (documents.select("text").mapInArrow(count, "block int, counts binary").repartition("block")
              .mapInArrow(add, "block int, counts binary"))
    for row in blocks.collect():  # one row for each of the fixed number of blocks
        ranks[row.block] = np.frombuffer(row.counts, dtype=np.uint16)
    return ranks.ravel()


def _describe(words: int, percent: int, ranks: np.ndarray):
    """For each document its set's size and identity, its rarest n-grams, and its spread over the hashes."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = gram_sets(batch.column("text"), words)
            prefixes, ranges = [], []
            for grams in sets:
                rarity = ranks[(grams >> np.uint64(64 - RARITY_BITS)).astype(np.int64)]
                order = np.argsort(rarity, kind="stable")
                prefixes.append(grams[order[:prefix_length(len(grams), percent)]].tobytes() if len(grams) else b"")
                ranges.append(np.bincount((grams % np.uint64(RANGES)).astype(np.int64), minlength=RANGES)
                              .astype(np.uint32).tobytes())
            high, low = ([int(mix(s + np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for salt in (1, 2))
            yield record_batch(_SETS, doc_id=batch.column("doc_id"), n_shingles=[len(s) for s in sets],
                               high=high, low=low, prefix=prefixes, ranges=ranges)

    return describe


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1_000):
            part = batch.slice(at, 1_000)
            grams = [np.frombuffer(x, dtype=np.int64) for x in part.column("prefix").to_pylist()]
            lengths = [len(g) for g in grams]
            yield record_batch(_POSTINGS, gram=np.concatenate(grams), doc_id=np.repeat(part.column("doc_id").to_numpy(), lengths),
                               place=np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches cut at the ends of groups, with the number of each row's group."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        numbers = _numbers(table, keys)
        cut = int(np.searchsorted(numbers, numbers[-1]))
        if cut:
            yield table.slice(0, cut).combine_chunks(), numbers[:cut]
        rest = table.slice(cut)
    if rest is not None:
        yield rest.combine_chunks(), _numbers(rest, keys)


def _numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings of n-grams that several documents have."""
    for table, group in whole_groups(batches, ["gram"]):
        yield from table.filter(pa.array(np.bincount(group)[group] > 1)).to_batches()


class SeenPairs:
    """Numbers of pairs met so far, in sorted runs that are merged as they grow alike in size."""

    def __init__(self) -> None:
        self.runs: list[np.ndarray] = []

    def fresh(self, pairs: np.ndarray) -> np.ndarray:
        """Which of the distinct, sorted ``pairs`` are new; all of them count as met afterwards."""
        new = np.ones(len(pairs), dtype=bool)
        for run in self.runs:
            at = np.minimum(np.searchsorted(run, pairs), len(run) - 1)
            new &= run[at] != pairs
        if new.any():
            self.runs.append(pairs[new])
        while len(self.runs) > 1 and len(self.runs[-2]) < 2 * len(self.runs[-1]):
            last = self.runs.pop()
            self.runs[-1] = np.sort(np.concatenate([self.runs[-1], last]), kind="stable")
        return new


def link_groups(group: np.ndarray, item: np.ndarray, items: int,
                alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Components of ``items`` by pairs of rows in one group for which ``alike`` holds.

    ``alike`` sees each pair of rows at most once, and none whose items are connected.
    """
    labels, seen = np.arange(items), SeenPairs()
    at, apart = np.arange(len(group)), 1
    while True:
        at = at[at + apart < len(group)]
        at = at[group[at] == group[at + apart]]
        if not len(at):
            return labels
        if apart & (apart - 1) == 0:  # now and then, leave out groups that are all connected
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            done = np.minimum.reduceat(labels[item], starts) == np.maximum.reduceat(labels[item], starts)
            at = at[~np.repeat(done, np.diff(np.append(starts, len(group))))[at]]
        a = at[labels[item[at]] != labels[item[at + apart]]]
        b = a + apart
        pairs = np.minimum(item[a], item[b]) * items + np.maximum(item[a], item[b])
        pairs, first = np.unique(pairs, return_index=True)
        fresh = first[seen.fresh(pairs)]
        for start in range(0, len(fresh), 2_000):
            part = fresh[start:start + 2_000]
            part = part[labels[item[a[part]]] != labels[item[b[part]]]]
            good = part[alike(a[part], b[part])] if len(part) else part
            labels = join_labels(labels, item[a[good]], item[b[good]])
        apart += 1


def _roots(ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    moved = labels != np.arange(len(labels))
    return record_batch(_EDGES, a=ids[moved], b=ids[labels[moved]])


def _candidates(percent: int):
    """Edges between documents that share a rare n-gram and pass the filters."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ["gram", "first", "second"]):
            ids, item = np.unique(table["doc_id"].to_numpy(), return_inverse=True)
            n, place = table["n_shingles"].to_numpy(), table["place"].to_numpy()
            ranges = np.frombuffer(b"".join(table["ranges"].to_pylist()), dtype=np.uint32).reshape(-1, RANGES)

            def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                need = least_overlap(n[a], n[b], percent)
                lengths = np.minimum(n[a], n[b]) * 100 >= percent * np.maximum(n[a], n[b])
                places = np.minimum(n[a] - place[a], n[b] - place[b]) + np.minimum(place[a], place[b]) >= need
                return lengths & places & (np.minimum(ranges[a], ranges[b]).sum(axis=1) >= need)

            yield _roots(ids, link_groups(group, item, len(ids), alike))

    return find


def _overlaps(grams: np.ndarray, begin: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The sizes of the intersections of sets x[i] and y[i], which lie sorted in ``grams`` from ``begin`` on."""
    sizes, whole = np.diff(begin), np.zeros(len(x), dtype=np.int64)
    parts = np.cumsum(sizes[x] + sizes[y]) // 2_000_000
    for part in np.unique(parts):
        pairs = np.flatnonzero(parts == part)
        in_pair = []
        for side in (x[pairs], y[pairs]):
            offsets, at = ragged(begin[side], sizes[side])
            in_pair.append((offsets, grams[at] + np.repeat(np.arange(len(pairs)) * (grams.max() + 1), sizes[side])))
        (offsets, left), (_, right) = in_pair
        same = right[np.minimum(np.searchsorted(right, left), len(right) - 1)] == left
        whole[pairs] = np.add.reduceat(same.astype(np.int64), offsets[:-1])
    return whole


def _verified(words: int, percent: int):
    """Edges between documents of one family whose sets are as similar as asked."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, family in whole_groups(batches, ["family", "first", "second"]):
            ids = table["doc_id"].to_numpy()
            starts = np.flatnonzero(np.diff(family, prepend=-1))
            for at, to in zip(starts, np.append(starts[1:], len(ids))):
                sets = [s for part in text_slices(table.slice(at, to - at).to_batches(), "text")
                        for s in gram_sets(part.column("text"), words)]
                n = np.array([len(s) for s in sets])
                _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
                owner = np.repeat(np.arange(len(sets)), n)
                rank = np.argsort(np.argsort(count, kind="stable"))[gram]  # rare first
                order = np.lexsort((rank, owner))
                begin = np.concatenate([[0], np.cumsum(n)])
                sorted_rank = rank[order]
                place = np.arange(len(order)) - begin[owner]
                rows = np.flatnonzero(place < prefix_length(n, percent)[owner])
                rows = rows[np.lexsort((n[owner[rows]], sorted_rank[rows]))]

                def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                    x, y = owner[rows[a]], owner[rows[b]]
                    need = least_overlap(n[x], n[y], percent)
                    p, q = place[rows[a]], place[rows[b]]
                    good = np.minimum(n[x], n[y]) * 100 >= percent * np.maximum(n[x], n[y])
                    good &= np.minimum(n[x] - p, n[y] - q) + np.minimum(p, q) >= need
                    good[good] = _overlaps(gram, begin, x[good], y[good]) >= need[good]
                    return good

                yield _roots(ids[at:to], link_groups(sorted_rank[rows], owner[rows], len(sets), alike))

    return verify


def in_block_pairs(rows: DataFrame, group: str, weight: str, limit: int) -> DataFrame:
    """``rows`` with ``first`` and ``second``, so that each (group, first, second) fits a task.

    Groups above ``limit`` are dealt into blocks, and every pair of blocks meets once.
    """
    large = (rows.groupBy(group).agg(F.sum(weight).alias("size")).where(F.col("size") > limit)
             .select(group, F.ceil(F.col("size") * 2 / limit).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    return (rows.join(large, group, "left").withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
            .drop("blocks", "block", "other"))


def similar_groups(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Documents are linked when their sets of ``words``-word n-grams have at least
    ``percent`` hundredths of their union in common; component_id is the smallest
    doc_id that links lead to. Words are split at white space and lower-cased (A-Z);
    a text of fewer words is one n-gram, and one without words, or null, is linked
    with nothing. doc_id must tell rows apart; other columns play no part.
    """
    text = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(text.mapInArrow(_describe(words, percent, _rarity(text, words)),
                                  "doc_id long, n_shingles long, high long, low long, prefix binary, ranges binary"), "jaccard")
    # Equal sets are one from here on, under their smallest doc_id.
    equal = stored(sets.where("n_shingles > 0").groupBy("high", "low", "n_shingles")
                   .agg(F.min("doc_id").alias("same_as")), "jaccard")
    distinct = sets.join(equal.select(F.col("same_as").alias("doc_id")), "doc_id", "left_semi")
    shared = stored(distinct.select("doc_id", "prefix").mapInArrow(_postings, "gram long, doc_id long, place int")
                    .repartition("gram").sortWithinPartitions("gram")
                    .mapInArrow(_shared, "gram long, doc_id long, place int"), "jaccard")
    met = in_block_pairs(shared.withColumn("one", F.lit(1)), "gram", "one", ROWS_PER_TASK).drop("one")
    candidates = (met.join(distinct.select("doc_id", "n_shingles", "ranges"), "doc_id")
                  .repartition("gram", "first", "second").sortWithinPartitions("gram", "first", "second", "n_shingles")
                  .mapInArrow(_candidates(percent), "a long, b long"))
    families = connected_components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = stored(families.join(equal.select(F.col("same_as").alias("doc_id"), "n_shingles"), "doc_id"), "jaccard")
    dealt = in_block_pairs(members, "family", "n_shingles", GRAMS_PER_TASK)
    links = (text.join(dealt.hint("shuffle_hash"), "doc_id")
             .repartition("family", "first", "second").sortWithinPartitions("family", "first", "second")
             .mapInArrow(_verified(words, percent), "a long, b long"))
    components = connected_components(links).select(F.col("node").alias("same_as"), "component")
    return (sets.select("doc_id", "n_shingles", "high", "low")
            .join(equal.join(components, "same_as", "left"), ["high", "low", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "same_as", "doc_id").alias("component_id")))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return similar_groups(read_table(spark, folder, "documents"), words=3, percent=90)
