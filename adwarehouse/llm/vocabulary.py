"""A vocabulary as a minimal acyclic transducer that turns terms into their sorted positions.

Built from sorted terms, the automaton shares common beginnings and endings, so it
stays small.  Each transition knows how many terms come before those that it leads
to; their sum along a term's path is the term's position.  Several groups of terms,
such as one for each language, have an entry state each and share everything else.

Texts are streamed through it as bytes, all words of a batch side by side.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Letters of a term, A to Z lower-cased; 0 for bytes between terms. All bytes beyond ASCII are letters.
FOLDED = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 0 for b in range(128)] + list(range(128, 256)), np.uint8)


class Transducer:
    """Positions of terms, counted from 0 over all groups in the order they were given."""

    def __init__(self, entries: dict[str, tuple[int, int]], arcs: np.ndarray, final: np.ndarray, n_terms: int):
        self.entries, self.arcs, self.final, self.n_terms = entries, arcs, final, n_terms

    @classmethod
    def build(cls, terms: Iterable[tuple[str, str]]) -> Transducer:
        """From ``(group, term)`` pairs, sorted by group and then by the term's UTF-8 bytes, without repeats."""
        known: dict[tuple, int] = {(True,): 0}  # a state by what follows it: whether a term ends, then its arcs
        sizes = [1]  # terms that end in or after each state
        entries, path, group, done, before, n = {}, [[False]], None, b"", 0, 0

        def close(depth: int) -> None:
            """Settle the states deeper than ``depth``, which no later term can change."""
            while len(path) > depth + 1:
                state = tuple(path.pop())
                number = known.setdefault(state, len(known))
                if number == len(sizes):
                    sizes.append(state[0] + sum(sizes[to] for _, to in state[1:]))
                path[-1][-1] = (path[-1][-1], number)

        def close_group() -> None:
            close(0)
            entries[group] = (known.setdefault(tuple(path[0]), len(known)), before)
            if entries[group][0] == len(sizes):
                sizes.append(n - before)

        for name, term in terms:
            letters = term.encode()
            if name != group:
                if group is not None:
                    close_group()
                group, path, done, before = name, [[False]], b"", n
            same = next((i for i, (a, b) in enumerate(zip(letters, done)) if a != b), min(len(letters), len(done)))
            close(same)
            for letter in letters[same:]:
                path[-1].append(letter)
                path.append([False])
            path[-1][0] = True
            done, n = letters, n + 1
        if group is not None:
            close_group()
        arcs = []
        for state, number in known.items():
            skipped = int(state[0])
            for letter, to in state[1:]:
                arcs.append((number, letter, to, skipped))
                skipped += sizes[to]
        final = np.array([state[0] for state in known], bool)
        return cls(entries, np.array(arcs, np.int32).reshape(-1, 4), final, n)

    def open(self) -> Transducer:
        """Lay the transitions out for :meth:`positions`.

        The arcs of all states are fitted into each other's gaps in one table.  A
        slot names its owner, so that a state never takes another's arc for its own.
        """
        letters = np.unique(self.arcs[:, 1])
        self.column = np.zeros(256, np.int32)
        self.column[letters] = np.arange(1, len(letters) + 1)
        source, letter, to, skipped = self.arcs.T.astype(np.int64)
        columns, counts = self.column[letter], np.bincount(source, minlength=len(self.final))
        first = np.cumsum(counts) - counts
        base, used, at = np.zeros(len(self.final), np.int64), bytearray(256), 0
        for state in np.flatnonzero(counts > 1):
            own = columns[first[state] : first[state] + counts[state]].tolist()
            while any(used[at + c] for c in own):
                at += 1
                if at + 256 > len(used):
                    used.extend(bytes(len(used)))
            base[state] = at
            for c in own:
                used[at + c] = 1
        single = np.flatnonzero(counts == 1)
        used.extend(bytes(len(single) + 256))
        gaps = np.flatnonzero(np.frombuffer(used, np.uint8)[256:] == 0)[: len(single)] + 256
        base[single] = gaps - columns[first[single]]
        slots = base[source] + columns
        self.base, size = base, int(max(base.max(initial=0), slots.max(initial=0))) + 257
        self.owner, self.table = np.full(size, -1, np.int32), np.zeros(size, np.int64)
        self.owner[slots], self.table[slots] = source, skipped << 32 | to
        return self

    def positions(self, data: np.ndarray, starts: np.ndarray, state: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Position of each word, or -1 for words that are no terms.

        ``data`` holds folded bytes and ends with a 0.  A word begins at each of
        ``starts``, from the entry ``state`` and ``position`` of its group.
        """
        found = np.full(len(starts), -1, np.int64)
        word, at, columns = np.arange(len(starts)), starts, self.column[data]
        while len(word):
            ended = data[at] == 0
            hits = ended & self.final[state]
            found[word[hits]] = position[hits]
            slot = self.base[state] + columns[at]
            alive = np.flatnonzero(self.owner[slot] == state)
            step = self.table[slot[alive]]
            word, at, state, position = word[alive], at[alive] + 1, step & 0xFFFFFFFF, position[alive] + (step >> 32)
        return found


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes of the texts, where each word begins, and the text it is in."""
    encoded = [t.encode() for t in texts]
    data = FOLDED[np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)]
    starts = np.flatnonzero((data[1:] > 0) & (data[:-1] == 0)) + 1
    ends = np.cumsum([len(e) + 1 for e in encoded])
    return data, starts, np.searchsorted(ends, starts)
