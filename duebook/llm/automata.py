"""Compile text templates into word-level nondeterministic finite automata (NFAs).

In the template syntax, ``[...]`` is an optional group, ``(...|...)`` lists alternatives, and
``<holder:8>`` is a wildcard that matches one to eight words. ``<holder:8+>`` also matches any larger
number of words within one paragraph, non-greedily: it stops as soon as the rest of the template
matches. Groups can be nested. All other words are required and must match exactly, ignoring case,
whitespace and ASCII punctuation.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator, Sequence

_NORMALIZATION_TABLE = bytes(
    ord(chr(byte).lower()) if chr(byte).isalnum() else ord(" ") for byte in range(128)
) + bytes(range(128, 256))
_TEMPLATE_TOKEN_PATTERN = re.compile(
    r"<[^<>:]*:(?P<most>\d+)(?P<more>\+)?>|[][()|]|[^][()|<]+|<"
)
_CLOSING_BRACKETS = {"[": "]", "(": ")"}
_WILDCARD = b"*"
_EPSILON = b""

# Maps each set of NFA states to the start indices of the runs currently in it.
_ActiveRuns = dict[frozenset[int], list[int]]


def words_of(text: bytes) -> list[bytes]:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def find_paragraph_starts(text: bytes) -> set[int]:
    """Return the indices of words that follow a line with no words, e.g. an empty comment line."""
    starts, n_words = set(), 0
    for words in map(words_of, text.splitlines()):
        if not words:
            starts.add(n_words)
        n_words += len(words)
    return starts


class WordAutomaton:
    """An NFA that accepts the word sequences matching a template."""

    def __init__(self, template: str) -> None:
        self._edges: dict[tuple[int, bytes], set[int]] = defaultdict(set)
        self._n_states = 1
        self._loops: set[int] = set()
        self._final, self._mandatory = self._compile(
            _TEMPLATE_TOKEN_PATTERN.finditer(template), 0, None
        )
        self._initial = self._closure([0])
        self._openers = {word for state, word in self._edges if state in self._initial}
        if self._final in self._initial or _WILDCARD in self._openers:
            raise ValueError(f"a template must begin with fixed wording: {template!r}")
        self.vocabulary = set().union(*self._mandatory)
        self.heeds_paragraphs = bool(self._loops)

    def may_accept(self, present_words: set[bytes]) -> bool:
        """Check whether ``present_words`` has all required words of at least one alternative."""
        return any(map(present_words.issuperset, self._mandatory))

    def find(
        self, words: Sequence[bytes], paragraph_starts: Container[int] = ()
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, length)`` of the longest match at each index where a match starts.

        ``paragraph_starts`` holds the word indices where paragraphs begin. Runs that reach the same
        states are merged, so matching takes linear time even if a long paragraph repeatedly
        matches the start of the template.
        """
        match_ends: dict[int, int] = {}
        pos = 0
        for candidate_start in [
            pos for pos, word in enumerate(words) if word in self._openers
        ]:
            pos, runs = max(pos, candidate_start), {}
            while pos < len(words) and (runs or pos == candidate_start):
                if words[pos] in self._openers:
                    runs[self._initial] = [pos]
                runs = self._advance(runs, words[pos], pos in paragraph_starts)
                pos += 1
                for states, starts in runs.items():
                    if self._final in states:
                        match_ends.update(dict.fromkeys(starts, pos))
        return ((start, end - start) for start, end in sorted(match_ends.items()))

    def _advance(
        self, runs: _ActiveRuns, word: bytes, is_paragraph_start: bool
    ) -> _ActiveRuns:
        next_runs: _ActiveRuns = {}
        for states, starts in runs.items():
            next_states = self._closure(
                target
                for state in (states - self._loops if is_paragraph_start else states)
                for label in (word, _WILDCARD)
                for target in self._edges.get((state, label), ())
            )
            if self._final in next_states:
                next_states -= self._loops
            if next_states in next_runs:
                next_runs[next_states] += starts
            elif next_states:
                next_runs[next_states] = starts
        return next_runs

    def _compile(
        self, tokens: Iterator[re.Match], entry_state: int, closing_bracket: str | None
    ) -> tuple[int, list[set[bytes]]]:
        """Compile a group and return its exit state and the required words of each alternative."""
        end_states = [entry_state]
        required_words = [set()]
        for token in tokens:
            if token[0] == closing_bracket:
                break
            if token[0] in _CLOSING_BRACKETS.values():
                raise ValueError(f"{token[0]!r} closes no region")
            if token[0] == "|":
                end_states.append(entry_state)
                required_words.append(set())
            elif token[0] in _CLOSING_BRACKETS:
                end_states[-1], alternatives = self._compile(
                    tokens, end_states[-1], _CLOSING_BRACKETS[token[0]]
                )
                required_words[-1] |= set.intersection(*alternatives)
            elif token["most"]:
                chain = end_states[-1:]
                for _ in range(int(token["most"])):
                    chain.append(self._follow(chain[-1:], _WILDCARD))
                if token["more"]:
                    chain.append(self._loop(chain[0]))
                end_states[-1] = self._follow(chain[1:], _EPSILON)
            else:
                for word in words_of(token[0].encode()):
                    end_states[-1] = self._follow(end_states[-1:], word)
                    required_words[-1].add(word)
        else:
            if closing_bracket:
                raise ValueError(f"a region lacks its {closing_bracket!r}")
        if closing_bracket == "]":
            end_states.append(entry_state)
            required_words.append(set())
        return self._follow(end_states, _EPSILON), required_words

    def _follow(self, states: Iterable[int], word: bytes) -> int:
        """Add and return a state with a transition on ``word`` from each of ``states``."""
        for state in states:
            self._edges[state, word].add(self._n_states)
        self._n_states += 1
        return self._n_states - 1

    def _loop(self, entry_state: int) -> int:
        """Add a state reached from ``entry_state`` by one or more words of the current paragraph."""
        loop_entry = self._follow([entry_state], _EPSILON)
        loop_state = self._follow([loop_entry], _WILDCARD)
        self._edges[loop_state, _WILDCARD].add(loop_state)
        self._loops |= {loop_entry, loop_state}
        return loop_state

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack.extend(self._edges.get((state, _EPSILON), ()))
        return frozenset(visited)
