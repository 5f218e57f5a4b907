"""Ordered lists kept as a position column: inserting at a position, and
replaying requests for positions (numbering from 1 is in
:mod:`vitrina.plans.history`)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shift(start, requests):
    """Apply ``requests`` (array of structs with ``p``) in order to a
    position: each one at or below the running position moves it up one."""
    return F.aggregate(requests, start, lambda acc, r: acc + F.when(acc >= r["p"], 1).otherwise(0))


def insert_at_position(items: DataFrame, new: DataFrame, keys: Sequence[str], position: str,
                       order: str) -> tuple[DataFrame, DataFrame]:
    """Insert each request of ``new`` at its position, in ``order``: the
    list's positions at or above it move up by one first. Gaps stay.

    Returns (items, new) with final positions. Each list's requests are
    folded as one ordered array (bounded by the request batch, not by the
    list), joined to the list's rows; a new row is moved only by requests
    after it.
    """
    reqs = (new.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                      F.col(position).alias("p")))).alias("_reqs")))
    moved_items = (items.join(reqs, list(keys), "left")
                   .withColumn(position, F.when(F.col("_reqs").isNull(), F.col(position))
                               .otherwise(_shift(F.col(position), F.col("_reqs"))))
                   .drop("_reqs"))
    own_order = F.col(order)
    later = F.filter(F.col("_reqs"), lambda r: r["o"] > own_order)
    placed = (new.join(reqs, list(keys), "left")
              .withColumn(position, _shift(F.col(position), later)).drop("_reqs"))
    return moved_items, placed


class RankedList:
    """A long list of numbers from 0 that is read, extended and shortened at any place.

    It is kept in blocks of bounded length with the place of each block's first
    item, so that a change moves one block and not the whole list.
    """

    BLOCK = 2_048

    def __init__(self, items: Sequence[int]) -> None:
        self.blocks = [list(items[at:at + self.BLOCK // 2]) for at in range(0, len(items), self.BLOCK // 2)] or [[]]
        self.home = {item: block for block in self.blocks for item in block}
        self._index()

    def _index(self) -> None:
        self.starts = np.cumsum([0, *map(len, self.blocks)])
        self.place = {id(block): i for i, block in enumerate(self.blocks)}

    def __len__(self) -> int:
        return int(self.starts[-1])

    def _find(self, at: int) -> tuple[int, int]:
        block = int(self.starts[1:-1].searchsorted(at, side="right"))
        return block, at - int(self.starts[block])

    def __getitem__(self, at: int) -> int:
        block, inside = self._find(at)
        return self.blocks[block][inside]

    def insert(self, at: int, item: int) -> None:
        number, inside = self._find(at)
        block = self.blocks[number]
        block.insert(inside, item)
        self.home[item] = block
        self.starts[number + 1:] += 1
        if len(block) > self.BLOCK:
            upper = block[self.BLOCK // 2:]
            del block[self.BLOCK // 2:]
            self.blocks.insert(number + 1, upper)
            self.home.update(dict.fromkeys(upper, upper))
            self._index()

    def swap(self, at: int) -> None:
        """Exchange the items at ``at`` and behind it."""
        (a, i), (b, j) = self._find(at), self._find(at + 1)
        first, second = self.blocks[a][i], self.blocks[b][j]
        self.blocks[a][i], self.blocks[b][j] = second, first
        self.home[first], self.home[second] = self.blocks[b], self.blocks[a]

    def remove(self, item: int) -> None:
        block = self.home.pop(item)
        block.remove(item)
        self.starts[self.place[id(block)] + 1:] -= 1

    def items(self) -> list[int]:
        return [item for block in self.blocks for item in block]


class _Tour:
    """The positions of one list while requests enter it. Items are numbered in the
    order that decides between equal positions."""

    def __init__(self, owners: Sequence[int], positions: dict[int, int | None]) -> None:
        self.owners, self.positions = owners, positions  # of the items stored before the first request
        self.listed: RankedList | None = None  # all items, once they are numbered from 1
        self.unplaced: set[int] = set()  # items in ``listed`` that have lost their position since

    def _last(self) -> int | None:
        if self.listed is None:
            return max((p for p in self.positions.values() if p is not None), default=None)
        at = len(self.listed)
        while at and self.listed[at - 1] in self.unplaced:
            at -= 1
        return at or None

    def lose(self, items: Iterable[int]) -> None:
        if self.listed is None:
            self.positions.update(dict.fromkeys(items))
        else:
            self.unplaced.update(items)

    def enter(self, new: int, wanted: int | None, losing: Iterable[int]) -> None:
        """Take in ``new`` at its position; ``losing`` lose theirs, but still count for the last one."""
        last = self._last()
        if last is None:
            wanted = 1 if wanted is None else wanted
        elif wanted is not None:
            wanted = min(wanted, last + 1)
        self.lose(losing)
        if self.listed is None:
            self._number(new, wanted)
            return
        moved = sorted(self.unplaced)
        if wanted is None:
            moved = sorted([*moved, new])
        else:
            self._insert(new, max(wanted - 1, 0), wanted < 1)
        for item in self.unplaced:
            self.listed.remove(item)
        for item in moved:
            self.listed.insert(len(self.listed), item)
        self.unplaced = set()

    def _number(self, new: int, wanted: int | None) -> None:
        """Enter ``new`` among positions as they were stored, and number them all."""
        at, owner = self.positions, self.owners[new]
        own = {p for item, p in at.items() if self.owners[item] == owner}
        if wanted is not None and wanted in own:
            end = wanted
            while end in own:
                end += 1
            for item, p in at.items():
                if p is not None and p >= wanted:
                    at[item] = p + 1 + (p < end and self.owners[item] == owner)
        at[new] = wanted
        self.listed = RankedList(sorted(at, key=lambda item: (at[item] is None, at[item] or 0, item)))

    def _insert(self, new: int, at: int, ahead: bool) -> None:
        listed, owner = self.listed, self.owners[new]
        holder = listed[at] if at < len(listed) else None
        if holder is None or holder in self.unplaced or ahead:
            listed.insert(at, new)
        elif self.owners[holder] != owner:
            listed.insert(at + (new > holder), new)
        else:
            # The owner's run moves on by one more than the others, so its last item meets the one behind it.
            behind = at + 1
            while behind < len(listed) and listed[behind] not in self.unplaced and self.owners[listed[behind]] == owner:
                behind += 1
            if behind < len(listed) and listed[behind] not in self.unplaced and listed[behind] < listed[behind - 1]:
                listed.swap(behind - 1)
            listed.insert(at, new)

    def final(self) -> dict[int, int | None]:
        if self.listed is None:
            return self.positions
        return {item: None if item in self.unplaced else at for at, item in enumerate(self.listed.items(), 1)}


def replay_positions(items: DataFrame, group: str, order: Sequence[str], owner: str, position: str, out: str,
                     stored: str | None = None, loses_at: Sequence[str] = ()) -> DataFrame:
    """The place that each item has in its ``group``'s list once all have
    entered it in ``order`` at the ``position`` they ask for, as ``out`` beside
    the ``order`` columns, which identify an item.

    An item asking for a position beyond the last one gets the next. If it finds an
    item of its ``owner`` at its position, that one and its neighbours of the same
    owner move back by one, then all from there on. The list is then numbered from
    1 by position, without one last, and ``order``. Items marked ``stored`` are in
    the list from the start, at whatever position they have; they keep it if nothing
    enters. An item loses its position when the item named by ``loses_at`` (columns
    like ``order``) enters any list.

    As each step depends on the list that the last one left, a list is replayed in
    one task, in a time that grows in proportion to its items, but for the logarithm;
    different lists run side by side.
    """
    marks = {"_stored": F.col(stored) if stored else F.lit(False),
             **{f"_lost{i}": F.col(loses_at[i]) if loses_at else F.lit(None).cast("long") for i in range(len(order))}}
    lost = [f"_lost{i}" for i in range(len(order))]

    def replay(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in order])
        wanted, is_stored = table["_wanted"].to_pylist(), table["_stored"].to_pylist()
        tour = _Tour(table["_owner"].to_pylist(), {i: p for i, p in enumerate(wanted) if is_stored[i]})
        entering = [(*turn, i) for i, turn in enumerate(zip(*(table[c].to_pylist() for c in order))) if not is_stored[i]]
        losing = sorted((*turn, i) for i, turn in enumerate(zip(*(table[c].to_pylist() for c in lost))) if turn[0] is not None)
        done = 0
        for *turn, new in entering:
            first = done
            while done < len(losing) and losing[done][:-1] < tuple(turn):
                done += 1
            tour.lose(x[-1] for x in losing[first:done])
            first = done
            while done < len(losing) and losing[done][:-1] == tuple(turn):
                done += 1
            tour.enter(new, wanted[new], [x[-1] for x in losing[first:done]])
        tour.lose(x[-1] for x in losing[done:])
        places = tour.final()
        return table.select(list(order)).append_column(out, pa.array([places[i] for i in range(len(table))], pa.int64()))

    schema = ", ".join(f"{c} long" for c in [*order, out])
    return (items.select(group, *order, F.col(owner).alias("_owner"), F.col(position).alias("_wanted"), *[c.alias(n) for n, c in marks.items()])
            .groupBy(group).applyInArrow(replay, schema))
