"""Compile license templates in SPDX markup into a single word-level automaton.

``<<beginOptional>>...<<endOptional>>`` marks optional text and can be nested.
``<<var;name="...";match="...">>`` marks a replaceable region. If ``match`` lists pipe-separated
literals, the region must match one of them. Otherwise it matches zero or more arbitrary words.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# All ASCII characters except digits and lowercase letters.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

# Code for out-of-vocabulary words. As a transition label, it is a wildcard matching any word.
OTHER = 0

_WORD = re.compile(rb"[^%s]+" % re.escape(SEPARATORS))
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>(?!>)", re.DOTALL)
_PLAIN_CHOICES = re.compile(r'match="\(?([\w\s|/,-]*)\)?"')


class Match(NamedTuple):
    """A template index, the number of words matched, and how many of them matched wildcards."""

    template: int
    n_words: int
    n_replaced: int


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) with transitions labelled by word codes.

    A template can match anywhere in a text, so regions before its first required text are
    irrelevant and ignored. That text must have at least two words, which anchor the match.
    """

    def __init__(
        self, templates: Iterable[str], max_replaced_words: int | None = None
    ) -> None:
        self.codes: dict[str, int] = {}
        self.openings: dict[tuple[int, int], list[int]] = defaultdict(list)
        self._max_replaced_words = max_replaced_words
        self._steps: list[dict[int, int]] = []
        self._skips: list[list[int]] = []
        # Map wildcard loop states and accepting states to their template index.
        self._loops: dict[int, int] = {}
        self._accepting: dict[int, int] = {}
        for template_idx, text in enumerate(templates):
            self._accepting[self._compile(text)] = template_idx
        # Epsilon transitions only lead forward, so one backward pass computes all epsilon closures.
        self._reach: list[set[int]] = [{state} for state in range(len(self._steps))]
        for state in reversed(range(len(self._steps))):
            self._reach[state].update(
                *(self._reach[target] for target in self._skips[state])
            )

    def matches(self, words: Sequence[int]) -> Iterator[Match]:
        """Yield the match with the most literal words per template at the start of ``words``."""
        return (match for _, match in self.search(words, [0]))

    def search(
        self, words: Sequence[int], starts: Sequence[int]
    ) -> list[tuple[int, Match]]:
        """Return ``(start, match)`` pairs for ``starts``, which must be in ascending order.

        If runs from two starts are in the same wildcard loop at the same word, only the later one
        continues: both would end identically, and it is the tighter match. As a result, no region
        scans a word twice.
        """
        loop_entries: dict[int, int] = {}
        return sorted(
            (pos, match)
            for pos in reversed(starts)
            for match in self._run(words, pos, loop_entries)
        )

    def _run(
        self, words: Sequence[int], start: int, loop_entries: dict[int, int]
    ) -> Iterable[Match]:
        """Return matches from ``start``. ``loop_entries`` tracks where loops were first entered."""
        active = dict.fromkeys(
            self.openings.get(tuple(words[start : start + 2]), ()), 0
        )
        best_matches: dict[int, Match] = {}
        new_entries: dict[int, int] = {}
        for length, pos in enumerate(range(start, len(words)), 1):
            if not (active := self._advance(active, words[pos])):
                break
            for state in active.keys() & self._accepting.keys():
                previous = best_matches.get(state)
                if (
                    not previous
                    or length - active[state] > previous.n_words - previous.n_replaced
                ):
                    best_matches[state] = Match(
                        self._accepting[state], length, active[state]
                    )
            for loop in active.keys() & self._loops.keys():
                if pos >= loop_entries.get(loop, len(words)) or self._is_closed(
                    loop, best_matches
                ):
                    del active[loop]
                else:
                    new_entries.setdefault(loop, pos)
        loop_entries.update(new_entries)
        return best_matches.values()

    def _is_closed(self, loop: int, accepted_states: Iterable[int]) -> bool:
        """Return whether the wildcard loop is followed by required text that has fully matched."""
        return any(
            self._accepting[state] == self._loops[loop]
            and state not in self._reach[loop]
            for state in accepted_states
        )

    def _advance(self, active: dict[int, int], word: int) -> dict[int, int]:
        """Consume a word and return the next states, each with its minimum replaced-word count."""
        next_states: dict[int, int] = {}
        for state, n_replaced in active.items():
            for label in self._steps[state].keys() & {word, OTHER}:
                cost = n_replaced + int(label == OTHER)
                for target in self._reach[self._steps[state][label]]:
                    next_states[target] = min(cost, next_states.get(target, cost))
        return next_states

    def _compile(self, template: str) -> int:
        """Add a template's states and return its accepting state."""
        state = self._new_state()
        optional_stack = []
        has_anchor = False
        parts = [*_MARKUP.split(template), None, None]
        for literal, tag, attributes in zip(
            parts[::3], parts[1::3], parts[2::3], strict=True
        ):
            words = self._encode(literal)
            if words and not optional_stack and not has_anchor:
                if len(words) < 2:
                    raise ValueError(
                        f"a template must open with two fixed words: {literal!r}"
                    )
                self.openings[words[0], words[1]].append(state)
                has_anchor = True
            state = self._add_words(state, words)
            if tag == "beginOptional":
                optional_stack.append(state)
                state = self._join([state])
            elif tag == "endOptional" and optional_stack:
                state = self._join([state, optional_stack.pop()])
            elif tag == "var":
                state = self._add_replaceable(state, attributes)
            elif tag or optional_stack or not has_anchor:
                raise ValueError(
                    f"unbalanced markup or no mandatory wording: {template[:60]!r}"
                )
        return state

    def _encode(self, text: str) -> list[int]:
        words = (word.decode() for word in _WORD.findall(text.encode().lower()))
        return [self.codes.setdefault(word, len(self.codes) + 1) for word in words]

    def _new_state(self) -> int:
        self._steps.append({})
        self._skips.append([])
        return len(self._steps) - 1

    def _join(self, states: list[int]) -> int:
        """Create a state reachable from each of ``states`` by an epsilon transition."""
        target = self._new_state()
        for state in states:
            self._skips[state].append(target)
        return target

    def _add_words(self, state: int, words: Iterable[int]) -> int:
        for word in words:
            next_state = self._steps[state][word] = self._new_state()
            state = next_state
        return state

    def _add_replaceable(self, state: int, attributes: str) -> int:
        if choices := _PLAIN_CHOICES.search(attributes):
            alternatives = map(self._encode, choices[1].split("|"))
            return self._join(
                [self._add_words(self._join([state]), words) for words in alternatives]
            )
        if self._max_replaced_words is None:
            loop = self._join([state])
            self._steps[loop][OTHER] = loop
            self._loops[loop] = len(self._accepting)
            return self._join([loop])
        end_states = [state]
        for _ in range(self._max_replaced_words):
            end_states.append(self._add_words(end_states[-1], [OTHER]))
        return self._join(end_states)
