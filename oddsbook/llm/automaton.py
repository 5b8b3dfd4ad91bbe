"""Probabilistic automata learned by merging states of a prefix tree.

The examples form a prefix tree with counts.  Working outwards from the
root, a state merges with an earlier one if their ending and transition
frequencies differ no more than Hoeffding's bound allows, all the way down;
otherwise it is kept as a state of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from math import log, sqrt


class State:
    __slots__ = ("ends", "passes", "next")

    def __init__(self):
        self.ends = 0
        self.passes: Counter[str] = Counter()
        self.next: dict[str, State] = {}

    @property
    def total(self) -> int:
        return self.ends + sum(self.passes.values())


def prefix_tree(words: Iterable[str]) -> State:
    root = State()
    for word in words:
        state = root
        for c in word:
            state.passes[c] += 1
            state = state.next.setdefault(c, State())
        state.ends += 1
    return root


def _alike(a: State, b: State, alpha: float) -> bool:
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        n, m = a.total, b.total
        if n and m:
            bound = sqrt(0.5 * log(2 / alpha)) * (1 / sqrt(n) + 1 / sqrt(m))
            shares = [(a.ends / n, b.ends / m), *((a.passes[c] / n, b.passes[c] / m) for c in a.passes | b.passes)]
            if any(abs(p - q) > bound for p, q in shares):
                return False
        pairs += [(a.next[c], b.next[c]) for c in b.next if c in a.next]
    return True


def _fold(into: State, other: State) -> None:
    """Add the counts of a tree to a state and to the states after it."""
    pairs = [(into, other)]
    while pairs:
        a, b = pairs.pop()
        a.ends += b.ends
        a.passes.update(b.passes)
        for c, child in b.next.items():
            if c in a.next:
                pairs.append((a.next[c], child))
            else:
                a.next[c] = child


def infer(words: Iterable[str], alpha: float = 0.05) -> list[tuple[float, dict[str, tuple[float, int]]]]:
    """The automaton as a list of states, the first one being the start:
    the log probability to end, and per symbol its log probability and the
    next state."""
    root = prefix_tree(words)
    kept = [root]
    border = [(root, c) for c in sorted(root.next)]
    while border:
        parent, c = border.pop(0)
        state = parent.next[c]
        if any(state is k for k in kept):
            continue
        match = next((k for k in kept if _alike(k, state, alpha)), None)
        if match is None:
            kept.append(state)
        else:
            parent.next[c] = match
            _fold(match, state)
        border = [(k, c) for k in kept for c in sorted(k.next) if not any(k.next[c] is s for s in kept)]
    number = {id(state): i for i, state in enumerate(kept)}
    out = []
    for state in kept:
        total = state.total + 1
        out.append((log((state.ends + 0.5) / total),
                    {c: (log(n / total), number[id(state.next[c])]) for c, n in state.passes.items()}))
    return out


def log_likelihood(automaton, word: str, unseen: float = -12.0) -> float:
    """Log probability of a word; a symbol without a transition costs
    ``unseen`` and leaves the state as it is."""
    state, score = 0, 0.0
    for c in word:
        step, state = automaton[state][1].get(c, (unseen, state))
        score += step
    return score + automaton[state][0]
