"""A suffix automaton over several short texts, with how often each of their parts occurs."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """All runs of words of the texts added; a state stands for runs that end at the same places."""

    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link, self.length, self.weight = [-1], [0], [0]

    def state(self, length: int, link: int, edges: dict[Hashable, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.weight.append(0)
        return len(self.next) - 1

    def add(self, words: Sequence[Hashable], weight: int) -> None:
        """Add a text that stands for ``weight`` equal ones."""
        last = 0
        for word in words:
            last = self.extend(last, word)
            self.weight[last] += weight

    def extend(self, last: int, word: Hashable) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self.split(last, word, known)
        new = self.state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self.split(last, word, known)
        return new

    def split(self, last: int, word: Hashable, known: int) -> int:
        """A copy of ``known`` for its shorter runs, which now end at more places."""
        copy = self.state(self.length[last] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def finish(self) -> None:
        """Pass the weights on to shorter runs, once all texts are added."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.weight[self.link[state]] += self.weight[state]

    def repeated(self, words: Sequence[Hashable], size: int) -> list[int]:
        """Where in an added text runs of ``size`` words begin that occur more than once in all texts."""
        state, found = 0, []
        for at, word in enumerate(words):
            state = self.next[state][word]
            # Shorten the match to the runs that still hold the last ``size`` words.
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if at >= size - 1 and self.weight[state] > 1:
                found.append(at - size + 1)
        return found
