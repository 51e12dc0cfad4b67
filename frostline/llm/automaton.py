"""A generalized suffix automaton over words (Blumer et al., 1985 and 1987).

It accepts every contiguous subsequence of its input sequences, and never matches across two of
them. For n words it has at most 2n + 1 states and 3n edges.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

# Indexed by state: outgoing edges, suffix link, and longest string length. State 0 is the root.
# Plain lists let executors deserialize a broadcast automaton without this package installed.
Automaton = tuple[list[dict[bytes, int]], list[int], list[int]]


def build_automaton(sequences: Iterable[Sequence[bytes]]) -> Automaton:
    edges, links, lengths = [{}], [-1], [0]

    def add_state(outgoing: dict[bytes, int], link: int, length: int) -> int:
        edges.append(outgoing)
        links.append(link)
        lengths.append(length)
        return len(edges) - 1

    def get_or_clone_target(state: int, word: bytes) -> int:
        """Return the state whose longest string is ``state``'s plus ``word``, cloning if needed."""
        target = edges[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = clone = add_state(
            edges[target].copy(), links[target], lengths[state] + 1
        )
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = links[state]
        return clone

    for words in sequences:
        last = 0
        for word in words:
            if word in edges[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, 0, lengths[last] + 1)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)
    return edges, links, lengths


def matching_statistics(
    automaton: Automaton,
    words: Iterable[bytes],
    shortest: int,
    longest: float = math.inf,
) -> Iterator[tuple[int, int, int]]:
    """Stream words through the automaton, tracking the longest match ending at each position.

    Yields ``(stop, length, state)`` wherever that match has at least ``shortest`` words. Matches
    exceeding ``longest`` are truncated to their last ``longest`` words.
    """
    edges, links, lengths = automaton
    state = length = 0
    for stop, word in enumerate(words, 1):
        while state and word not in edges[state]:
            state = links[state]
            length = lengths[state]
        if word in edges[state]:
            state = edges[state][word]
            length += 1
            if length >= shortest:
                if length > longest:
                    length -= 1
                    state = links[state] if lengths[links[state]] == length else state
                yield stop, length, state
