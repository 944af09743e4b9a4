"""A minimal acyclic automaton over words that numbers them, kept as one file for memory mapping.

Words that end alike share states, so the automaton is far smaller than the list of words. An arc
carries how many words sort before it in its state; their sum along a word's path, plus the words
that end on the way, is the word's number. All words of a block are looked up together, one byte at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class _State:
    """A state under construction: its arcs in the order of their bytes, and how many words it leads to."""

    __slots__ = ("arcs", "final", "words", "number")

    def __init__(self):
        self.arcs: list[list] = []
        self.final, self.words, self.number = False, 0, 0

    def shape(self) -> tuple:
        return (self.final, *((byte, id(target)) for byte, target in self.arcs))


def _build(words: Sequence[bytes]) -> _State:
    """The smallest automaton of sorted distinct words: once a word is passed, its tail is merged with an equal one."""
    known: dict[tuple, _State] = {}
    root = _State()
    path = [root]
    last = b""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            state.words = state.final + sum(target.words for _, target in state.arcs)
            path[-1].arcs[-1][1] = known.setdefault(state.shape(), state)

    for word in words:
        same = 0
        while same < min(len(word), len(last)) and word[same] == last[same]:
            same += 1
        settle(same)
        for byte in word[same:]:
            state = _State()
            path[-1].arcs.append([byte, state])
            path.append(state)
        path[-1].final = True
        last = word
    settle(0)
    return root


def compile_lexicon(words: Sequence[bytes]) -> list[np.ndarray]:
    """Arrays of the automaton of sorted distinct words: arcs as ``256 * state + byte``, their targets, the words before them, and final states."""
    root = _build(words)
    states, waiting, seen = [], [root], {id(root)}
    while waiting:
        state = waiting.pop()
        state.number = len(states)
        states.append(state)
        for _, target in state.arcs:
            if id(target) not in seen:
                seen.add(id(target))
                waiting.append(target)
    arcs, targets, before = [], [], []
    for state in states:
        passed = int(state.final)
        for byte, target in state.arcs:
            arcs.append(256 * state.number + byte)
            targets.append(target.number)
            before.append(passed)
            passed += target.words
    return [np.array(column, np.uint32) for column in (arcs, targets, before, [s.final for s in states])]


def pack(arrays: Sequence[np.ndarray]) -> bytes:
    """Arrays of 32-bit numbers as one file: how many there are, their lengths, then their values."""
    head = np.array([len(arrays), *map(len, arrays)], np.uint32)
    return np.concatenate([head, *arrays]).astype("<u4").tobytes()


def unpack(path: str) -> list[np.ndarray]:
    """The arrays of a packed file, mapped into memory instead of read."""
    data = np.asarray(np.memmap(path, "<u4", "r"))
    lengths = data[1 : 1 + data[0]].astype(np.int64)
    ends = 1 + len(lengths) + np.cumsum(lengths)
    return [data[end - length : end] for end, length in zip(ends, lengths)]


def look_up(lexicon: Sequence[np.ndarray], words: Sequence[bytes]) -> np.ndarray:
    """The number of each word in the sorted list that the lexicon was made from, or -1."""
    arcs, targets, before, final = lexicon
    out = np.full(len(words), -1, np.int64)
    if not len(arcs):
        return out
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    starts = np.cumsum(lengths) - lengths
    alive = np.flatnonzero(lengths > 0)
    state, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    depth = 0
    while len(alive):
        wanted = 256 * state[alive] + data[starts[alive] + depth]
        arc = np.minimum(np.searchsorted(arcs, wanted.astype(np.uint32)), len(arcs) - 1)
        hit = arcs[arc] == wanted
        alive, arc = alive[hit], arc[hit]
        state[alive] = targets[arc]
        number[alive] += before[arc]
        depth += 1
        done = lengths[alive] == depth
        ended = alive[done]
        ended = ended[final[state[ended]] == 1]
        out[ended] = number[ended]
        alive = alive[~done]
    return out
