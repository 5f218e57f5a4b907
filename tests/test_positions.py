"""Long ordered lists against a plain list, and requests for positions against plain updates."""

import random
import time

import pytest

from vitrina.operators import positions


def test_ranked_list_equals_plain_list(monkeypatch):
    monkeypatch.setattr(positions.RankedList, "BLOCK", 8)
    rnd = random.Random(1)
    plain = list(range(30))
    ranked = positions.RankedList(plain)
    for item in range(30, 600):
        at = rnd.randint(0, len(plain))
        plain.insert(at, item)
        ranked.insert(at, item)
        if rnd.random() < 0.4:
            gone = plain.pop(rnd.randrange(len(plain)))
            ranked.remove(gone)
        at = rnd.randrange(len(plain) - 1)
        plain[at:at + 2] = plain[at + 1], plain[at]
        ranked.swap(at)
        assert len(ranked) == len(plain) and ranked[at] == plain[at]
    assert ranked.items() == plain


def enter(at, owners, new, wanted, losing):
    """Take in ``new`` by updating every item's position in ``at``."""
    last = max((p for p in at.values() if p is not None), default=None)
    if last is None:
        wanted = 1 if wanted is None else wanted
    elif wanted is not None and wanted > last:
        wanted = last + 1
    at.update(dict.fromkeys(losing))
    own = {p for i, p in at.items() if p is not None and owners[i] == owners[new]}
    if wanted in own:
        end = wanted
        while end in own:
            for i, p in [(i, p) for i, p in at.items() if p == end and owners[i] == owners[new]]:
                at[i] = -p - 1  # risen, marked so that it rises once
            end += 1
        for i, p in at.items():
            at[i] = p if p is None else -p if p < 0 else p
        for i, p in at.items():
            at[i] = p + 1 if p is not None and p >= wanted else p
    at[new] = wanted
    for place, i in enumerate(sorted(at, key=lambda i: (at[i] is None, at[i] or 0, i)), 1):
        at[i] = place


@pytest.mark.parametrize("seed", range(3))
def test_tours_equal_plain_updates(seed):
    for case in range(100):
        replay_and_update(random.Random(100 * seed + case))


def replay_and_update(rnd):
    n = rnd.randint(1, 40)
    owners = [rnd.randrange(rnd.choice([1, 2, 6])) for _ in range(n)]
    stored = {i for i in range(n) if rnd.random() < rnd.choice([0, 0.5])}
    at = {i: rnd.choice([None, 1, 1, 2, 3, 4, 7, 9]) for i in stored}
    tour = positions._Tour(owners, dict(at))
    for new in range(n):
        if new in stored:
            continue
        gone, losing = ([i for i in at if rnd.random() < 0.1] for _ in range(2))
        wanted = rnd.choice([None, 0, 1, 1, 2, 3, 5, 8, 30])
        tour.lose(gone)
        at.update(dict.fromkeys(gone))
        tour.enter(new, wanted, losing)
        enter(at, owners, new, wanted, losing)
        assert tour.final() == at


def test_a_long_list_takes_time_in_proportion():
    rnd = random.Random(2)
    spent = []
    for n in (50_000, 200_000):
        owners = [rnd.randrange(n // 10) for _ in range(n)]
        tour, start = positions._Tour(owners, {}), time.process_time()
        for new in range(n):
            tour.enter(new, rnd.randint(1, new + 1), [])
        spent.append(time.process_time() - start)
    assert spent[1] < 8 * spent[0]
