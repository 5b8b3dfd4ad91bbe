"""Token ids of a corpus in compressed binary shards.

A shard file holds the documents of one stretch of the id order: a small
table of documents, then a wavelet matrix over all their token ids, which
gives access to single tokens, counts and positions without unpacking (see
``wavelet``).  Tasks write shards under names of their own and report them
in a table, so files of lost attempts are never read.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsbook.llm.batches import WordIds, run_sums, take_runs, text_slices
from oddsbook.llm.files import create, one_task_each, reader
from oddsbook.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 4_000_000
SHARDS = "part int, seq int, path string, n_docs bigint, n_tokens bigint"
KNOWN_PIECES = 1_000_000  # most pieces of words whose ids a process keeps
NO_ID = np.iinfo(np.int64).min  # stands for a null document id


# A word of Latin letters and the punctuation that closes it.
LATIN_WORD = r"^(?P<letters>[A-Za-zªµºÀ-ÖØ-öø-ÿ]+)(?P<closing>[!-/:-@\[-`{-~]*)$"


class WordTokenizer:
    """Ids of a ``tokenizers`` file whose tokens never cross white space.

    Texts are cut at spaces and line breaks.  A word of Latin letters, with or
    without closing punctuation, is cut once more before the punctuation, and
    its letters need no normalising beyond lower case: they go straight to the
    library's BPE model.  Other words take the library's full route.  Each
    distinct piece is encoded once, whatever words it stands in.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.table = WordIds(self._encode, KNOWN_PIECES)
        # Byte-level models spell each byte of a letter with one character.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(0xAA, 0x100)}
        # Only if the short route agrees on sample words is it taken at all.
        self.direct = all(self._full(f"Größe{end}") == self._letters("größe") + self._full(end)
                          for end in (",", *string.punctuation, string.punctuation))

    def _full(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(
            word if word.isascii() else word.translate(self.spelling))]

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = array("i"), array("q")
        for piece in pieces:
            if self.direct and piece.isalpha() and max(piece) < "\u0100":
                own = self._letters(piece)
            else:
                own = self._full(piece)
            ids.extend(own)
            lengths.append(len(own))
        return np.array(ids, np.int32), np.array(lengths, np.int64)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, each with the end id, and their numbers."""
        parts = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        words = parts.flatten().dictionary_encode()
        letters, closing = words.dictionary, pa.nulls(len(words.dictionary), pa.string())
        if self.direct:
            cut = pc.extract_regex(words.dictionary, LATIN_WORD)
            letters = pc.coalesce(pc.utf8_lower(pc.struct_field(cut, "letters")), words.dictionary)
            closing = pc.struct_field(cut, "closing")
        pieces = pa.concat_arrays([letters, closing.fill_null("")]).dictionary_encode()
        ids, lengths = self.table.lookup(
            pieces.dictionary.to_numpy(zero_copy_only=False), np.full(len(letters), 2),
            pieces.indices.to_numpy().reshape(2, -1).T.ravel())
        ids, lengths = take_runs(ids, np.concatenate([[0], np.cumsum(lengths)]), words.indices.to_numpy())
        lengths = run_sums(lengths, pc.list_value_length(parts).to_numpy())
        return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


_TOKENIZERS: dict[str, WordTokenizer] = {}


def load_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The tokenizer of a file with its table of words, kept for the next
    tasks of the same process."""
    if tokenizer_file not in _TOKENIZERS:
        _TOKENIZERS[tokenizer_file] = WordTokenizer(tokenizer_file)
    return _TOKENIZERS[tokenizer_file]


def write_shards(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text",
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every text and write its ids in ascending order of document id.

    Returns the table of shards ``(part, seq, path, n_docs, n_tokens)``, read
    back from ``folder``; ``(part, seq)`` is their order.  A null text is
    empty and has the end id only.  Documents without an id come first;
    repeated rows stay, next to each other.
    """
    rows = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        part, seq = TaskContext.get().partitionId(), 0
        names, ids, lengths, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            path, out = create(f"{folder}/shards", ".twm")
            with out:
                _write_shard(out, np.concatenate(names), np.concatenate(lengths), np.concatenate(ids))
            row = [[part], [seq], [path], [sum(map(len, names))], [held]]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                names=["part", "seq", "path", "n_docs", "n_tokens"])

        for batch, texts in text_slices(batches):
            own, sizes = tokenizer.encode(texts, end_id)
            names.append(batch.column(0).fill_null(NO_ID).to_numpy())
            ids.append(own)
            lengths.append(sizes)
            held += len(own)
            if held >= shard_tokens:
                yield flush()
                names, ids, lengths, held, seq = [], [], [], 0, seq + 1
        if names:
            yield flush()

    rows.mapInArrow(run, SHARDS).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(SHARDS).parquet(f"{folder}/index")


def _write_shard(out, names: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
    out.write(struct.pack("<Q", len(names)))
    out.write(names.astype("<i8").tobytes())
    out.write(lengths.astype("<i8").tobytes())
    out.write(WaveletMatrix.build(ids).to_bytes())


def read_shard(path: str) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, their numbers of tokens, and the tokens of one shard."""
    with reader(path) as stream:
        raw = stream.read()
    n_docs, = struct.unpack_from("<Q", raw)
    names = np.frombuffer(raw, "<i8", n_docs, 8)
    lengths = np.frombuffer(raw, "<i8", n_docs, 8 + names.nbytes)
    return names, lengths, WaveletMatrix.from_bytes(memoryview(raw)[8 + 2 * names.nbytes:])


def _placed(shards: DataFrame) -> DataFrame:
    """Each shard's path with the number of ids in the shards before it."""
    # One row per shard of millions of tokens: few enough for one task.
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return one_task_each(shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
                         .select("path", "start"))


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Per shard: document ids, ids before each, their numbers, all ids."""
    for batch in batches:
        for path, start in zip(*(c.to_pylist() for c in batch.columns)):
            names, lengths, tokens = read_shard(path)
            yield (pa.array(names, mask=names == NO_ID), start + np.cumsum(lengths) - lengths, lengths,
                   tokens.to_array().astype("<u4"))


def read_documents(shards: DataFrame) -> DataFrame:
    """``(id, start, ids)`` of every document in the shards, ``start`` being
    the number of ids before the document in the whole corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, starts, lengths, ids in _opened(batches):
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([names, pa.array(starts), lists], names=["id", "start", "ids"])

    return _placed(shards).mapInArrow(run, "id bigint, start bigint, ids array<int>")


def document_checksums(shards: DataFrame) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every document in the shards:
    the checksum is that of its ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, starts, lengths, ids in _opened(batches):
            raw = memoryview(ids).cast("B")
            ends = np.cumsum(lengths) * 4
            sums = [zlib.crc32(raw[a:b]) for a, b in zip((ends - lengths * 4).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [names, pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())],
                names=["id", "start", "n_tokens", "ids_crc32"])

    return _placed(shards).mapInArrow(run, "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
