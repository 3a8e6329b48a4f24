"""A generalised suffix automaton (Blumer et al., 1987) over sequences of hashable tokens."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """Recognises every substring of the given token sequences, using linear space.

    Each state represents substrings with the same set of end positions. The longest has
    ``lengths[state]`` tokens. The rest are its suffixes that are longer than any substring of
    the suffix link, ``links[state]``.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def scan(
        self, tokens: Iterable[Hashable], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(tokens read, state, length)`` for the longest matching suffix at each position.

        Positions where the match has fewer than ``min_length`` tokens are skipped.
        """
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = length = 0
        for tokens_read, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if state := transitions[state].get(token, ROOT):
                length += 1
                if length >= min_length:
                    yield tokens_read, state, length

    def shortest_first(self) -> list[int]:
        """Return the non-root states sorted by length, so each comes after its suffix link."""
        return sorted(range(1, len(self.links)), key=self.lengths.__getitem__)

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self.moves[last]:
            return self._follow_exactly(last, token)
        new_state = self._add({}, ROOT, self.lengths[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._follow_exactly(last, token)
        return new_state

    def _follow_exactly(self, state: int, token: Hashable) -> int:
        """Follow ``token`` to a state of length ``lengths[state] + 1``, cloning if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[Hashable, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1
