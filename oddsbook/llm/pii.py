"""Personal data in text: fixed patterns, and a skip-chain CRF that adds
mentions which the patterns miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  The CRF labels the tokens that hold a digit or an ``@``.  It is
fitted on the patterns' own findings in a bounded sample of documents, and
then carries them to partial or reworded mentions: a number that is written
out once and shortened later gets one label in the whole document.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from oddsbook.llm.crf import SkipChainCRF
from oddsbook.llm.spans import Covered, Finder, Span, find_spans, labelled_texts

KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS = 5000
SURE = 0.9  # least probability of an added mention

# Possessive repeats and the look-behinds only save time: they do not change
# what matches.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
EDGES = ".,;:!?\"'*#$%&|<>[]{}"


def luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, done := domain.end()))
        at = text.find("@", max(at + 1, done))
    return found


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind's pattern that pass its check."""
    out = [(start, 0, end) for start, end in emails(text)]
    out += [(m.start(), 1, m.end()) for m in IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                out.append((m.start(), 2, m.end()))
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def token_features(token: str, before: str, after: str) -> list[float]:
    digits = sum(c.isdigit() for c in token)
    letters = sum(c.isalpha() for c in token)
    sizes = [digits == 0, 1 <= digits <= 3, 4 <= digits <= 6, 7 <= digits <= 9, 10 <= digits <= 13,
             14 <= digits <= 19, digits > 19]
    signs = ["@" in token, token.count(".") == 3, token.count(".") > 0, "-" in token, token[:1] == "+",
             token[:1] == "(", token[-1:] == ")", letters > 0, letters > digits]
    near = [before[-1:] == ")", before[-2:-1] == "+", after[:1] == "(", after[:1].isdigit()]
    return [1.0, *map(float, sizes), *map(float, signs), *map(float, near)]


def token_key(token: str) -> str | None:
    """What repeated or similar tokens have in common."""
    digits = "".join(c for c in token if c.isdigit())
    if "@" in token or token.count(".") == 3:
        return token.lower()
    return digits[-7:] if len(digits) >= 7 else None


class TokenGraph:
    """Candidate tokens of some texts with their features and links."""

    def __init__(self, texts: list[str], patterns: list[list[Span]]):
        self.owner, self.spans = [], []
        features, known, chain, skip = [], [], [], []
        for owner, (text, found) in enumerate(zip(texts, patterns)):
            last: dict[str, int] = {}
            at, previous = 0, None
            for m in TOKEN.finditer(text):
                word = m[0].strip(EDGES)
                if not word:
                    continue
                start = m.start() + m[0].index(word)
                end, node = start + len(word), len(self.spans)
                while at < len(found) and max(e for _, _, e in found[at:at + 4]) <= start:
                    at += 1
                label = next((k + 1 for s, k, e in found[at:at + 4] if s < end and start < e), 0)
                before, after = text[max(0, start - 3):start].strip(), text[end:end + 3].strip()
                features.append(token_features(word, before, after))
                known.append(label)
                if previous is not None and start - previous[1] <= 3:
                    chain.append((previous[0], node))
                key = token_key(word)
                if key is not None:
                    if key in last:
                        skip.append((last[key], node))
                    last[key] = node
                previous = (node, end)
                self.owner.append(owner)
                self.spans.append((start, end))
        self.features = np.array(features)
        self.known = np.array(known, np.int64)
        self.chain = np.array(chain, np.int64).reshape(-1, 2)
        self.skip = np.array(skip, np.int64).reshape(-1, 2)


def fit(texts: list[str]) -> SkipChainCRF | None:
    """A CRF fitted on the patterns' findings, or None if there are none.

    Texts with findings are also used twice over, as documents that repeat
    their mentions, from which the links between repeated tokens learn.
    """
    texts = texts + [f"{t}\n{t}" for t in texts if pattern_spans(t)]
    graph = TokenGraph(texts, [pattern_spans(t) for t in texts])
    if not graph.known.any():
        return None
    return SkipChainCRF(len(KINDS) + 1).fit(graph.features, graph.chain, graph.skip, graph.known)


def make_finder(model: SkipChainCRF | None) -> Finder:
    def find(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        base = [pattern_spans(t) for t in texts]
        added: list[list[Span]] = [[] for _ in texts]
        graph = TokenGraph(texts, base) if model else None
        if graph and graph.spans:
            # What a pattern found is certain; everything else is open.
            chance = model.marginals(graph.features, graph.chain, graph.skip,
                                     np.where(graph.known > 0, graph.known, -1))
            label = np.where(chance[:, 1:].max(axis=1) >= SURE, chance.argmax(axis=1), 0)
            linked = set(map(tuple, graph.chain.tolist()))
            for node in np.flatnonzero((label > 0) & (graph.known == 0)).tolist():
                own = added[graph.owner[node]]
                start, end = graph.spans[node]
                kind = int(label[node]) - 1
                if (node - 1, node) in linked and own and own[-1][1:] == (kind, graph.spans[node - 1][1]):
                    start = own.pop()[0]  # neighbouring tokens of one mention
                own.append((start, kind, end))
        covered = [Covered(b) for b in base]
        return [(b, [s for s in a if c.free(s[0], s[2])]) for b, a, c in zip(base, added, covered)]

    return find


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Personal data of every document, as ``spans.find_spans`` returns it.

    The CRF learns from at most ``sample_rows`` documents, and from a bounded
    number of findings in all others for kinds that are rare there.  Without
    any finding in the whole corpus, only the patterns apply.
    """
    model = fit(labelled_texts(docs, id_col, text_col, sample_rows, pattern_spans, KINDS))
    return find_spans(docs, KINDS, lambda: make_finder(model), id_col, text_col)
