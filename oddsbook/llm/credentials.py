"""Credentials in text: fixed patterns, and automata that score formats.

The patterns find assigned secrets, access keys and long hexadecimal strings.
Their findings in a bounded sample of documents are labelled examples: an
automaton per kind learns how such credentials are spelt, and another one
how ordinary long tokens are.  Every further token that could be a
credential is scored, and added if a credential format explains it clearly
better than ordinary text does.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from oddsbook.llm.automaton import infer, log_likelihood
from oddsbook.llm.spans import Covered, Finder, Span, by_hash, find_spans, labelled_texts

KINDS = ("assign", "access", "hex")
SAMPLE_ROWS = 5000
EXAMPLES = 1000  # most examples of a kind that an automaton learns from, chosen by hash
LONGEST = 100  # symbols of an example that an automaton learns from
MARGIN = 0.7  # least gain in log probability per symbol over ordinary text

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,}+")

# Symbols by class: digits, letters of hexadecimal numbers, other letters.
CLASSES = str.maketrans({c: k for k, cs in {
    "9": "0123456789", "a": "abcdef", "z": "ghijklmnopqrstuvwxyz",
    "A": "ABCDEF", "Z": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in cs})


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind's pattern that are long enough."""
    out = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        out += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return sorted(out + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def is_candidate(token: str) -> bool:
    """A long token with digits and letters."""
    return len(token) >= 16 and any(map(str.isdigit, token)) and any(map(str.isalpha, token))


def fit(texts: list[str]) -> tuple[dict[int, list], list] | None:
    """Automata of the credential kinds and of ordinary tokens."""
    examples: dict[int, set[str]] = {k: set() for k in range(len(KINDS))}
    ordinary: set[str] = set()
    for text in texts:
        found = pattern_spans(text)
        for start, kind, end in found:
            value = ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]
            if not value.isdigit():  # plain numbers say nothing about the format
                examples[kind].add(value[:LONGEST])
        covered = Covered(found)
        # Open candidates are not yet known to be ordinary.
        ordinary |= {m[0] for m in WORD.finditer(text)
                     if not is_candidate(m[0]) and covered.free(m.start(), m.end())}

    def learn(values: set[str]) -> list:
        return infer(v.translate(CLASSES) for v in by_hash(values)[:EXAMPLES])

    formats = {kind: learn(values) for kind, values in examples.items() if len(values) >= 5}
    return (formats, learn(ordinary)) if formats and ordinary else None


def make_finder(model: tuple[dict[int, list], list] | None) -> Finder:
    def score(token: str) -> tuple[float, int]:
        """The best format's gain per symbol over ordinary text, and its kind."""
        formats, ordinary = model
        symbols = token.translate(CLASSES)
        plain = log_likelihood(ordinary, symbols)
        return max(((log_likelihood(a, symbols) - plain) / len(symbols), kind) for kind, a in formats.items())

    def find(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        out = []
        for text in texts:
            base, added = pattern_spans(text), []
            covered = Covered(base)
            for m in CANDIDATE.finditer(text) if model else ():
                token = m[0]
                if not is_candidate(token):
                    continue
                gain, kind = score(token)
                if gain >= MARGIN and covered.free(m.start(), m.end()):
                    added.append((m.start(), kind, m.end()))
            out.append((base, added))
        return out

    return find


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Credentials of every document, as ``spans.find_spans`` returns them.

    The automata learn from at most ``sample_rows`` documents, and from a bounded
    number of findings in all others for kinds that are rare there.  Without
    enough examples in the whole corpus, only the patterns apply.
    """
    model = fit(labelled_texts(docs, id_col, text_col, sample_rows, pattern_spans, KINDS))
    return find_spans(docs, KINDS, lambda: make_finder(model), id_col, text_col)
