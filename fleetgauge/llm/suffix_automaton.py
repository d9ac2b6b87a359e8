"""A generalized suffix automaton over word sequences that tracks each substring's first end position."""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Recognizes every substring of the added sequences, using at most two states per word.

    Word positions are global across sequences: the sequence's ``start_position`` plus the word's
    index. Sequences must be added in ascending order of start position.
    """

    moves: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])  # suffix link of each state
    depths: list[int] = field(
        default_factory=lambda: [0]
    )  # length of each state's longest substring
    first_ends: list[int] = field(
        default_factory=lambda: [0]
    )  # end position of each state's first occurrence

    def add(self, words: Sequence[bytes], start_position: int) -> None:
        """Extend the automaton with one sequence."""
        transitions = self.moves
        links = self.links
        depths = self.depths
        last_state = 0
        for position, word in enumerate(words, start_position):
            if word in transitions[last_state]:
                last_state = self._state_one_deeper(last_state, word)
                continue
            state, last_state = last_state, len(transitions)
            transitions.append({})
            links.append(0)
            depths.append(depths[state] + 1)
            self.first_ends.append(position)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last_state
                state = links[state]
            if state >= 0:
                links[last_state] = self._state_one_deeper(state, word)

    def matching_statistics(
        self, words: Sequence[bytes], start_position: int
    ) -> Iterator[int]:
        """For each word, yield the length of the longest substring ending there that also occurs earlier."""
        transitions = self.moves
        links = self.links
        depths = self.depths
        first_ends = self.first_ends
        state = match_length = 0
        for position, word in enumerate(words, start_position):
            while True:
                next_state = transitions[state].get(word)
                if next_state is not None and first_ends[next_state] < position:
                    state, match_length = next_state, match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = depths[state]
            yield match_length

    def to_bytes(self) -> bytes:
        """Serialize the automaton so it can be sent to other tasks."""
        return pickle.dumps((self.moves, self.links, self.depths, self.first_ends))

    @classmethod
    def from_bytes(cls, payload: bytes) -> "SuffixAutomaton":
        """Deserialize an automaton from the output of :meth:`to_bytes`."""
        return cls(*pickle.loads(payload))

    def _state_one_deeper(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning if needed."""
        transitions, links = self.moves, self.links
        target = transitions[state][word]
        if self.depths[target] == self.depths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        self.depths.append(self.depths[state] + 1)
        self.first_ends.append(self.first_ends[target])
        links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone
