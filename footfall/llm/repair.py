"""Re-Pair grammar compression of token ids.

The most frequent pairs of neighbouring ids are replaced by new ids
(nonterminals), again and again. What remains is a shorter sequence and a list
of rules. With each rule's expansion and its length at hand, any part of the
sequence decodes on its own.

All of a round's pairs are replaced at once, from left to right where
replacements would overlap, so a round is a few NumPy passes over the sequence.
"""

from __future__ import annotations

import numpy as np

#: Rounds of replacement and new ids per round, at most.
ROUNDS = 5
RULES_PER_ROUND = 3200
#: A pair is replaced if it occurs at least this often.
LEAST = 8

_SLOT_BITS = 20


def compress(ids: np.ndarray, last: np.ndarray, first_new: int, highest: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, last, rules) for ``ids``.

    ``last`` marks the ids that end a document; no pair reaches across them.
    Rule k stands for id ``first_new + k`` and is a pair of ids; no id exceeds
    ``highest``.
    """
    rules = np.zeros((0, 2), ids.dtype)
    code = np.uint32 if ids.itemsize == 2 else np.uint64
    half, down = code(8 * ids.itemsize), code(16 * ids.itemsize - _SLOT_BITS)
    spread = code(0x9E3779B97F4A7C15 >> (64 - 16 * ids.itemsize) | 1)
    for _ in range(rounds):
        free = min(RULES_PER_ROUND, highest + 1 - first_new - len(rules))
        if free <= 0 or len(ids) < 2:
            break
        pair = ids[:-1].astype(code) << half
        pair |= ids[1:]
        slot = (pair * spread) >> down
        slot[last[:-1]] = 0
        count = np.bincount(slot, minlength=1 << _SLOT_BITS)
        count[0] = 0
        # The fullest slots, and of each the pair that stands for it; another frequent pair there waits for the next round.
        full = np.flatnonzero(count >= max(LEAST, int(np.partition(count, -free)[-free])))[:free]
        if not len(full):
            break
        rule_of = np.full(1 << _SLOT_BITS, -1, np.int32)
        rule_of[full] = np.arange(len(full))
        rule = rule_of[slot]
        at = np.flatnonzero(rule >= 0)
        rule, found = rule[at], pair[at]
        chosen = np.zeros(len(full), code)
        chosen[rule] = found
        hit = chosen[rule] == found
        at, rule = at[hit], rule[hit]
        begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        run = np.repeat(begins, np.diff(begins, append=len(at)))
        apart = (np.arange(len(at)) - run) % 2 == 0
        at, rule = at[apart], rule[apart]
        ids, last, keep = ids.copy(), last.copy(), np.ones(len(ids), bool)
        ids[at] = first_new + len(rules) + rule
        last[at] = last[at + 1]
        keep[at + 1] = False
        ids, last = ids[keep], last[keep]
        rules = np.concatenate([rules, np.stack([chosen >> half, chosen & ((code(1) << half) - code(1))], axis=1).astype(ids.dtype)])
    return ids, last, rules


def lengths(rules: np.ndarray, first_new: int) -> np.ndarray:
    """How many original ids each rule stands for."""
    out = np.ones(len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist()):
        out[k] = (out[a - first_new] if a >= first_new else 1) + (out[b - first_new] if b >= first_new else 1)
    return out


class Decoder:
    """Expands any part of a compressed sequence."""

    def __init__(self, rules: np.ndarray, sizes: np.ndarray, first_new: int):
        self.first_new = first_new
        text: list[list[int]] = []
        for a, b in rules.tolist():
            text.append((text[a - first_new] if a >= first_new else [a]) + (text[b - first_new] if b >= first_new else [b]))
        self.flat = np.concatenate([np.arange(first_new), *text]).astype(np.uint32) if text else np.arange(first_new, dtype=np.uint32)
        self.size = np.concatenate([np.ones(first_new, np.int64), sizes])
        self.start = np.concatenate([np.arange(first_new), first_new + np.cumsum(sizes) - sizes])

    def expand(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.flat[np.repeat(self.start[ids] - ends + size, size) + np.arange(int(ends[-1]) if len(ends) else 0)]
