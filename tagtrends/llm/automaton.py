"""A suffix automaton over the words of many items, and the search for their passages."""

from __future__ import annotations

#: Lower-cases A-Z and blanks out all other ASCII but digits, so that a split gives words.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters of a UTF-8 text, A-Z lower-cased."""
    return text.translate(PLAIN).split() if text else []


class PassageAutomaton:
    """Recognises every run of ``window`` words of its items, and whole shorter items.

    One state stands for all word runs that end at the same places of the items; ``link``
    leads to the longest suffix that ends at more places. Reading a text word by word keeps
    the longest suffix read so far that occurs in any item, in constant time a word.
    """

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items by the state that stands for one of their windows, or for a whole short item.
        self.windows: dict[int, set[int | None]] = {}
        self.short: dict[int, list[tuple[int, int | None]]] = {}
        for key, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= window:
                    self.windows.setdefault(self._suffix(state, window), set()).add(key)
            if 0 < len(words) < window:
                self.short.setdefault(self._suffix(state, len(words)), []).append((len(words), key))
        #: The nearest state on the way to the root, itself included, where a short item ends.
        self.nearest = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.short else self.nearest[self.link[state]]

    def _new(self, length: int, link: int, out: dict[bytes, int]) -> int:
        self.next.append(out)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for exactly ``state`` + ``word``, parted from the longer runs of ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._new(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of what ``state`` stands for."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int | None]]:
        """Word spans (first, last + 1) covered by passages, disjoint and in order, and their items."""
        follow, link, length, nearest, window = self.next, self.link, self.length, self.nearest, self.window
        state = matched = 0
        spans: list[tuple[int, int]] = []
        items: set[int | None] = set()
        for at, word in enumerate(words, 1):
            while word not in follow[state]:
                if not state:
                    break
                state = link[state]
                matched = length[state]
            else:
                state = follow[state][word]
                matched += 1
                covered = 0
                if matched >= window:
                    covered = window
                    items |= self.windows[self._suffix(state, window)]
                end = nearest[state]
                while end > 0:
                    for n, key in self.short[end]:
                        if n <= matched:
                            covered = max(covered, n)
                            items.add(key)
                    end = nearest[link[end]]
                if covered:
                    first = at - covered
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, at))
        return spans, items
