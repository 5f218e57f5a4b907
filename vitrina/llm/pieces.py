"""Unigram vocabularies of text pieces, and the double-array trie that finds them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from vitrina.llm.words import mix, span_hashes

MARK = "▁"
UNKNOWN_PENALTY = 10.0


class DoubleArray:
    """A trie in two arrays: the child of node n by code c is n's base + c, if its check is n."""

    def __init__(self, keys: list[tuple[int, ...]], values: list[int]):
        nodes: list[dict[int, int]] = [{}]
        found = [-1]
        for key, value in zip(keys, values):
            at = 0
            for code in key:
                at = nodes[at].setdefault(code, len(nodes))
                if at == len(nodes):
                    nodes.append({})
                    found.append(-1)
            found[at] = value
        widest = max((max(x) for x in nodes if x), default=0) + 1
        size = len(nodes) + 2 * widest
        base, check, value = [0] * size, [-1] * size, [-1] * size
        check[0], free, hint, width = 0, 1, 0, 0
        place: dict[int, int] = {}
        # Wide nodes first, each group from its last place on; narrow nodes fill the gaps.
        for node in sorted((n for n, x in enumerate(nodes) if x), key=lambda n: (n > 0, -len(nodes[n]))):
            codes = sorted(nodes[node])
            while check[free] >= 0:
                free += 1
            hint, width = (hint, width) if len(codes) == width else (0, len(codes))
            start = max(free - codes[0], hint, 0)
            while any(check[start + c] >= 0 for c in codes):
                start += 1
                if start + widest >= len(check):
                    base += [0] * size
                    check += [-1] * size
                    value += [-1] * size
            hint = start
            place[node] = start
            for code in codes:
                check[start + code] = node
        # Children are placed; rename their parents from node numbers to slots.
        at = {0: 0}
        for node, children in enumerate(nodes):
            for code, child in children.items():
                at[child] = place[node] + code
                value[at[child]] = found[child]
        for node, start in place.items():
            base[at[node]] = start
        self.base = np.array(base, dtype=np.int32)
        self.check = np.array([at[x] if x >= 0 else -1 for x in check], dtype=np.int32)
        self.check[0] = -1
        self.value = np.array(value, dtype=np.int32)

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``codes``, -1 where there is none."""
        to = np.minimum(self.base[nodes] + codes, len(self.check) - 1)
        return np.where((self.check[to] == nodes) & (codes > 0), to, -1)


class Vocabulary:
    """Pieces with log scores, read from a SentencePiece model file.

    Models that were built by merging store a piece's merge rank in place of a
    log probability; with ``ranked`` the scores follow Zipf's law, a probability
    in proportion to 1 / (1 + rank). Pieces with a white-space mark after another
    character would join words and are left out.
    """

    def __init__(self, path: str, ranked: bool = True):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.surface = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.zeros(256, dtype=np.int32)
        usable = []
        for i, piece in enumerate(self.surface):
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or MARK in piece.lstrip(MARK)):
                usable.append(i)
        stored = np.array([model.get_score(i) for i in range(size)])
        if ranked:
            stored = -np.log1p(np.maximum(-stored, 0))
            stored -= np.log(np.exp(stored[usable]).sum())
        self.scores = stored
        self.unknown_score = float(stored[usable].min()) - UNKNOWN_PENALTY
        alphabet = sorted({ord(c) for i in usable for c in self.surface[i]})
        self.codes = np.zeros(0x110000, dtype=np.uint16)
        self.codes[alphabet] = np.arange(1, len(alphabet) + 1)
        self.keys = [tuple(self.codes[[ord(c) for c in self.surface[i]]].tolist()) for i in usable]
        self.usable = usable
        self.longest = max(map(len, self.keys))
        # Text may hold the mark itself; only a space may match the pieces' marks.
        self.codes[0x20], self.codes[ord(MARK)] = self.codes[ord(MARK)], 0

    def trie(self, backwards: bool = False) -> DoubleArray:
        return DoubleArray([k[::-1] for k in self.keys] if backwards else self.keys, self.usable)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts, each text that isn't empty after one extra space, and n + 1 offsets."""
    joined = [" " + x if x else "" for x in texts.to_pylist()]
    offsets = np.zeros(len(joined) + 1, dtype=np.int64)
    np.cumsum([len(x) for x in joined], out=offsets[1:])
    return np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), dtype=np.uint32), offsets


def distinct_pretokens(chars: np.ndarray, offsets: np.ndarray):
    """Pre-tokens are white-space marks with the characters up to the next mark.

    Returns the characters of every distinct pre-token in a row, their n + 1
    offsets, the number of the pre-token at each place of the texts, and the
    index of each text's first place (n + 1).
    """
    space = chars == 0x20
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(chars)) if len(start) else start
    hashes = span_hashes(mix(chars.astype(np.uint64) + np.uint64(1)) | np.uint64(1), start, end)
    _, at, which = np.unique(hashes, return_index=True, return_inverse=True)
    spans, inside = ragged(start[at], end[at] - start[at])
    return chars[inside], spans, which, np.searchsorted(start, offsets)


def free_boundaries(size: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The boundaries 0 to ``size`` that none of the pieces found from ``begin`` to ``end`` crosses.

    The best segmentation of a text is that of its parts between them, so long
    texts without spaces can be segmented in many short parts at once.
    """
    crossing = np.bincount(begin + 1, minlength=size + 2) - np.bincount(end, minlength=size + 2)
    return np.flatnonzero(np.cumsum(crossing)[:size + 1] == 0)


def ragged(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n + 1 offsets of runs laid in a row, and for each item the index it comes from."""
    offsets = np.zeros(len(start) + 1, dtype=np.int64)
    np.cumsum(length, out=offsets[1:])
    return offsets, np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])


def utf8_lengths(chars: np.ndarray) -> np.ndarray:
    return 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
