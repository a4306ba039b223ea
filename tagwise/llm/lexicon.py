"""A word list as a minimal acyclic transducer in one memory-mapped file.

Words that end alike share their last states. Each edge also knows how many
words sort before it, so the sum along a path is the word's number, under which
its token ids are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np


class Builder:
    """Builds the minimal automaton from words in byte order, merging equal states as it goes."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.final = [False]
        self.known: dict[tuple, int] = {}
        self.path: list[tuple[int, int, int]] = []
        self.last = b""

    def add(self, word: bytes) -> None:
        same = 0
        while same < min(len(word), len(self.last)) and word[same] == self.last[same]:
            same += 1
        self.merge(same)
        state = self.path[-1][2] if self.path else 0
        for byte in word[same:]:
            self.edges.append({})
            self.final.append(False)
            self.path.append((state, byte, len(self.edges) - 1))
            self.edges[state][byte] = state = len(self.edges) - 1
        self.final[state] = True
        self.last = word

    def merge(self, keep: int) -> None:
        """Replace the states of the last word beyond its first ``keep`` bytes by equal ones met before."""
        while len(self.path) > keep:
            above, byte, state = self.path.pop()
            self.edges[above][byte] = self.known.setdefault((self.final[state], *self.edges[state].items()), state)


def compile_lexicon(words: Mapping[bytes, Sequence[int]]) -> np.ndarray:
    """The transducer from each word to its ids, as one array of 32-bit integers.

    After the sizes come, sorted by state and byte, the edges' keys, targets
    and word counts before them, then the final states and the ids by word.
    """
    ordered = sorted(w for w in words if w)
    builder = Builder()
    for word in ordered:
        builder.add(word)
    builder.merge(0)
    number = {0: 0}
    queue = [0]
    for state in queue:
        for target in builder.edges[state].values():
            if target not in number:
                number[target] = len(number)
                queue.append(target)
    below: dict[int, int] = {}

    def count(state: int) -> int:
        stack = [state]
        while stack:
            top = stack[-1]
            waiting = [t for t in builder.edges[top].values() if t not in below]
            if waiting:
                stack.extend(waiting)
            else:
                below[stack.pop()] = builder.final[top] + sum(below[t] for t in builder.edges[top].values())
        return below[state]

    count(0)
    keys, targets, skips = [], [], []
    for state in queue:
        before = int(builder.final[state])
        for byte, target in sorted(builder.edges[state].items()):
            keys.append(number[state] << 8 | byte)
            targets.append(number[target])
            skips.append(before)
            before += below[target]
    ids = [words[w] for w in ordered]
    ends = np.cumsum([0, *map(len, ids)])
    parts = [keys, targets, skips, [builder.final[s] for s in queue], ends, [i for one in ids for i in one]]
    return np.concatenate([[len(p) for p in parts], *parts]).astype(np.int32)


class Lexicon:
    """Read access to a compiled lexicon; the arrays may be mapped from a file."""

    def __init__(self, compiled: np.ndarray):
        bounds = np.cumsum([6, *compiled[:6]])
        self.keys, self.targets, self.skips, self.final, self.ends, self.ids = (
            compiled[lo:hi] for lo, hi in zip(bounds, bounds[1:]))

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of each word ``data[start : start + length]``, or -1; all words take each step together."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return found
        active = np.flatnonzero(lengths > 0)
        state, number, step = np.zeros(len(active), np.int64), np.zeros(len(active), np.int64), 0
        while len(active):
            key = state << 8 | data[starts[active] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            active, at = active[known], at[known]
            state, number = self.targets[at].astype(np.int64), number[known] + self.skips[at]
            step += 1
            ended = lengths[active] == step
            whole = ended & (self.final[state] > 0)
            found[active[whole]] = number[whole]
            active, state, number = active[~ended], state[~ended], number[~ended]
        return found
