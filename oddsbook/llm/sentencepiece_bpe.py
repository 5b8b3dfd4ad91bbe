"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

Encoding splits normalised text into words that no vocabulary piece can
cross, and merges the distinct words of a slice of texts together.  Their
symbols lie in one flat array.  Each round looks up the rank of every
adjacent pair, takes the best rank of each word, merges at its leftmost
place in all words at once, and compacts the array; words without a
mergeable pair leave it.  If no later merge of the new piece can outrank the
merge itself, all its occurrences in the word merge in the same round, which
keeps very long words fast.

The supported models are BPE with identity normalisation, a leading space
mark and byte fallback.  The ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsbook.llm.batches import WordIds, text_slices

SPACE = "▁"
NO_RANK = np.iinfo(np.int32).max


def _replace_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    """One replacement character for each invalid byte."""
    return "�", error.start + 1


codecs.register_error("each-byte", _replace_byte)


class PieceModel:
    """Vocabulary of a SentencePiece BPE model file, as lookup arrays."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_file=model_file)
        self.size = size = sp.vocab_size()
        self.eos = sp.eos_id()
        pieces = [sp.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size)
                 if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        ids = {pieces[i]: i for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("pieces with a space after a letter are not supported")
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(size):
            if sp.is_byte(i):
                self.byte_ids[int(pieces[i][3:-1], 16)] = i
        # Symbols: an id per piece; a character outside the vocabulary is
        # ``size`` plus its code point and never merges.
        self.symbols = np.arange(size, size + 0x110000, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        # Rank: equal scores share a rank, so that the leftmost pair wins.
        scores = np.array([-sp.get_score(i) for i in plain])
        rank = np.full(size, NO_RANK, np.int64)
        rank[plain] = np.unique(scores, return_inverse=True)[1]
        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = i
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.ranks = rank[self.merged]
        # A piece may merge everywhere in a word at once if every pair that
        # holds it ranks after it.
        after = np.full(size, NO_RANK, np.int64)
        for part in (self.keys // size, self.keys % size):
            np.minimum.at(after, part, self.ranks)
        self.everywhere = after > rank
        # No piece holds a line break in most models: then it is a word of its own.
        self.lone_newline = not any("\n" in p for p in ids)
        end = "\n" if self.lone_newline else ""
        self.words = re.compile(f"{SPACE}*[^{SPACE}{end}]+|{SPACE}+|\n")
        self.raw = np.array([b"" if sp.is_control(i) else b" \xe2\x81\x87 " if sp.is_unknown(i)
                             else bytes([int(p[3:-1], 16)]) if sp.is_byte(i)
                             else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)], object)
        self.control = np.array([sp.is_control(i) for i in range(size)])
        self.leads = np.array([p.startswith(SPACE) for p in pieces])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of normalised words and the number of ids of each."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbol = self.symbols[chars]
        word = np.repeat(np.arange(len(words)), sizes)
        merged = np.zeros(len(symbol), np.int64)
        rank = np.full(len(symbol), NO_RANK, np.int64)
        self._rank_pairs(np.arange(len(symbol)), symbol, word, merged, rank)
        done_symbol, done_word = [], []
        while len(symbol):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            live = best != NO_RANK
            if not live.all():
                done_symbol.append(symbol[~live])
                done_word.append(word[~live])
                symbol, word, merged, rank, best = (a[live] for a in (symbol, word, merged, rank, best))
                if not len(symbol):
                    break
            at = self._places(np.flatnonzero(rank == best), word, merged)
            symbol[at] = merged[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbol, word, merged, rank = (a[keep] for a in (symbol, word, merged, rank))
            # Only the pairs on both sides of a new piece have changed.
            self._rank_pairs(np.concatenate([at, at[at > 0] - 1]), symbol, word, merged, rank)
        if not done_symbol:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        symbol, word = np.concatenate(done_symbol), np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbol[order], word[order], len(words))

    def _rank_pairs(self, at, symbol, word, merged, rank) -> None:
        """Set the piece and rank that the symbols at ``at`` make with the next one."""
        rank[at] = NO_RANK
        at = at[at + 1 < len(symbol)]
        left, right = symbol[at], symbol[at + 1]
        near = (word[at] == word[at + 1]) & (left < self.size) & (right < self.size)
        at, key = at[near], left[near] * self.size + right[near]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = self.keys[found] == key
        merged[at[hit]] = self.merged[found[hit]]
        rank[at[hit]] = self.ranks[found[hit]]

    def _places(self, at: np.ndarray, word: np.ndarray, merged: np.ndarray) -> np.ndarray:
        """Of the best-ranked places, those that merge in this round."""
        first = np.diff(word[at], prepend=-1) != 0
        lead = merged[at[first]][np.cumsum(first) - 1]
        at = at[first | ((merged[at] == lead) & self.everywhere[lead])]
        # Overlapping places merge from the left: every other one of a run.
        run = np.diff(at, prepend=-2) != 1
        offset = np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]
        return at[offset % 2 == 0]

    def _with_bytes(self, symbol, word, n_words) -> tuple[np.ndarray, np.ndarray]:
        """Characters outside the vocabulary as the ids of their bytes."""
        unknown = symbol >= self.size
        if unknown.any():
            ids, owner, last = [], [], 0
            for i in np.flatnonzero(unknown).tolist():
                raw = np.frombuffer(chr(int(symbol[i]) - self.size).encode(), np.uint8)
                ids += [symbol[last:i], self.byte_ids[raw]]
                owner += [word[last:i], np.full(len(raw), word[i])]
                last = i + 1
            symbol = np.concatenate([*ids, symbol[last:]])
            word = np.concatenate([*owner, word[last:]])
        return symbol.astype(np.int32), np.bincount(word, minlength=n_words)

    def split(self, text: str) -> list[str]:
        """Normalise a text and cut it into words."""
        if not text:
            return []
        if "  " in text or text[0] == " " or SPACE in text:
            return self.words.findall(SPACE + text.replace(" ", SPACE))
        # Without runs of spaces, every space starts a word.
        spaced = SPACE + text.replace(" ", " " + SPACE)
        return [w for w in spaced.replace("\n", " \n ").split(" ") if w] if self.lone_newline else spaced.split(" ")

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids: control ids vanish, the leading space mark goes, and
        each byte that is not valid UTF-8 becomes U+FFFD."""
        # A control id also ends a run of byte pieces.
        runs = np.split(ids, np.flatnonzero(self.control[ids[:-1]]) + 1)
        text = "".join([b"".join(self.raw[run].tolist()).decode("utf-8", "each-byte") for run in runs])
        spoken = ids[~self.control[ids]][:1]
        return text[1:] if len(spoken) and self.leads[spoken[0]] else text


_MODELS: dict[str, PieceModel] = {}


def load_model(model_file: str) -> PieceModel:
    """The model of a file, read once per process."""
    if model_file not in _MODELS:
        _MODELS[model_file] = PieceModel(model_file)
    return _MODELS[model_file]


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
           end_id: bool = True) -> DataFrame:
    """``(id, ids array<int>)`` of every text, with the end id if asked for.

    A null or empty text has no ids but the end id.  Repeated rows stay.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        table = WordIds(model.encode_words)
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), id_lists(*encode_texts(model, table, texts, end_id))], names=["id", "ids"])

    out_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {out_type}, ids array<int>").withColumnRenamed("id", id_col)


def encode_texts(model: PieceModel, table: WordIds, texts: list[str],
                 end_id: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and the number of ids of each."""
    words, counts = [], []
    for text in texts:
        found = model.split(text)
        words += found
        counts.append(len(found))
    ids, lengths = table.lookup(words, counts)
    if end_id:
        ids = np.insert(ids, np.cumsum(lengths), model.eos)
        lengths = lengths + 1
    return ids, lengths


def id_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))


def decode(rows: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(id, text)`` of arrays of ids; a null array gives an empty text."""
    rows = rows.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        for batch in batches:
            texts = [model.decode(np.array(ids.as_py() or [], np.int64)) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    out_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {out_type}, text string").withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, model_file: str, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Digests of every text's ids and of the text decoded from them.

    Returns ``(id, n_tokens, ids_sha256, decoded_sha256)``: the number of
    ids with the end id, and lowercase hex SHA-256 of the decimal ids joined
    by a space and of the decoded text in UTF-8.  Encoding and decoding run
    in one pass, so that ids never leave the task.  A null text is empty.
    """
    from hashlib import sha256

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        table = WordIds(model.encode_words)
        decimal = np.array([str(i) for i in range(model.size)], object)
        for part, texts in text_slices(batches):
            ids, lengths = encode_texts(model, table, texts, end_id=True)
            id_hash, text_hash = [], []
            for own in np.split(ids, np.cumsum(lengths)[:-1]):
                id_hash.append(sha256(" ".join(decimal[own].tolist()).encode()).hexdigest())
                text_hash.append(sha256(model.decode(own).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(lengths, pa.int64()), pa.array(id_hash), pa.array(text_hash)],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    out_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {out_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string") \
        .withColumnRenamed("id", id_col)
