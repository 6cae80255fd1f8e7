"""Byte-pair encoding (BPE) merges compiled into a DFA (Berglund et al. 2024).

Transitions are labelled with tokens, and the paths are exactly the token sequences BPE produces.
The DFA starts as one state with a self-loop per symbol. Each merge (left, right) adds a gadget:

- a transition for the merged token wherever a ``left`` transition is followed by a ``right`` one;
- a copy of the intermediate state without ``right``, which all ``left`` transitions now target.

All transitions with the same label share a target state. A row of the transition table therefore
only needs to store its missing labels, which form a few ranges under a suitable column order.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence

import ahocorasick

START_STATE = 0


class TokenAutomaton:
    """DFA for a BPE vocabulary in which each merged token comes from exactly one merge rule."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ):
        rules = [tuple(map(vocab.__getitem__, (u, v, u + v))) for u, v in merges]
        inner_ids = {piece: token for piece, token in vocab.items() if len(piece) == 1}
        final_ids = {
            piece[0]: token
            for piece, token in vocab.items()
            if piece[1:] == word_suffix
        }
        symbols = sorted({*inner_ids.values(), *final_ids.values()})
        # The matcher reads one character per symbol, so word-final symbols get their own character.
        symbol_chars = {token: chr(i) for i, token in enumerate(symbols, 1)}
        self._inner, self._final = (
            defaultdict(
                str,
                {ord(char): symbol_chars[token] for char, token in char_ids.items()},
            )
            for char_ids in (inner_ids, final_ids)
        )
        token_strings = _build_token_strings(symbol_chars, rules)
        self._columns, removed_ranges = _order_columns(symbols, rules)
        self._rows, self._targets = _add_gadgets(
            symbols, rules, self._columns, removed_ranges
        )
        self._arcs = ahocorasick.Automaton()
        for token, target in self._targets.items():
            transition = (
                len(token_strings[token]),
                self._columns[token],
                token,
                target,
            )
            self._arcs.add_word(token_strings[token], transition)
        self._arcs.make_automaton()

    @property
    def state_count(self) -> int:
        return len(self._rows)

    def step(self, state: int, token: int) -> int | None:
        """Return the next state for ``token``, or None if ``state`` has no such transition."""
        if token in self._targets and _has_transition(
            self._rows[state], self._columns[token]
        ):
            return self._targets[token]
        return None

    def encode(self, word: str) -> list[int]:
        """Encode a word as token IDs by finding its unique path in one left-to-right pass.

        Every prefix also has a unique path, so exactly one of the tokens ending at a position has a
        transition from the state reached at its start. Unknown characters are skipped.
        """
        symbol_string = word[:-1].translate(self._inner) + word[-1:].translate(
            self._final
        )
        rows = self._rows
        backpointers = [(0, None, None, START_STATE)]
        pos = 0
        for end_idx, transition in self._arcs.iter(symbol_string):
            if end_idx == pos:
                length, column, _, _ = transition
                if _has_transition(rows[backpointers[-length][-1]], column):
                    backpointers.append(transition)
                    pos += 1
        tokens = []
        while pos:
            length, _, token, _ = backpointers[pos]
            tokens.append(token)
            pos -= length
        return tokens[::-1]


def _build_token_strings(
    chars: Mapping[int, str], rules: Sequence[tuple[int, ...]]
) -> dict[int, str]:
    token_strings = dict(chars)
    for left, right, merged in rules:
        if (
            merged in token_strings
            or left not in token_strings
            or right not in token_strings
        ):
            raise ValueError("Each merge must make a new token from two earlier ones.")
        token_strings[merged] = token_strings[left] + token_strings[right]
    return token_strings


def _order_columns(
    symbols: Sequence[int], rules: Sequence[tuple[int, ...]]
) -> tuple[dict[int, int], list[tuple[int, int]]]:
    """Return each label's column index and the column range each merge removes from its new state.

    A state with no transition for a token never gains one for later merges that start with that
    token. Each token is therefore followed by those that have it as their left part, latest first.
    """
    subtree_sizes = dict.fromkeys([*symbols, *(merged for _, _, merged in rules)], 1)
    for left, _, merged in reversed(rules):
        subtree_sizes[left] += subtree_sizes[merged]
    columns, ends, offset = {}, {}, 0
    for symbol in symbols:
        columns[symbol] = offset
        ends[symbol] = offset = offset + subtree_sizes[symbol]
    removed_ranges = []
    for left, right, merged in rules:
        removed_ranges.append((columns[right], ends[right]))
        ends[merged] = ends[left]
        columns[merged] = ends[left] = ends[left] - subtree_sizes[merged]
    return columns, removed_ranges


def _add_gadgets(
    symbols: Sequence[int],
    rules: Sequence[tuple[int, ...]],
    columns: Mapping[int, int],
    removed_ranges: Sequence[tuple[int, int]],
) -> tuple[list[array], dict[int, int]]:
    """Return the transition table rows of reachable states, and each label's target state."""
    start_row = array("I")
    targets = dict.fromkeys(symbols, start_row)
    for (left, right, merged), removed_range in zip(rules, removed_ranges):
        if (
            left in targets
            and right in targets
            and _has_transition(targets[left], columns[right])
        ):
            targets[merged] = targets[right]
            targets[left] = _remove_label_range(targets[left], *removed_range)
    rows = list({id(row): row for row in (start_row, *targets.values())}.values())
    state_ids = {id(row): state_id for state_id, row in enumerate(rows)}
    return rows, {token: state_ids[id(row)] for token, row in targets.items()}


def _has_transition(row: array, column: int) -> bool:
    """Check for a transition in ``row``, the sorted boundaries of its missing label ranges."""
    return not bisect_right(row, column) & 1


def _remove_label_range(row: array, low: int, high: int) -> array:
    start = bisect_left(row, low)
    end = bisect_right(row, high)
    boundaries = [boundary for boundary, i in ((low, start), (high, end)) if i % 2 == 0]
    return row[:start] + array("I", boundaries) + row[end:]
