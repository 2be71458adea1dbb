"""Packing tokenised documents into training sequences of fixed length.

A bounded number of sequences is open at a time, filed by free space in a
bitset.  A piece goes where it leaves the least room; when too many sequences
are open, the fullest is closed.  Pieces come longest first.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelwatch.llm.tables import read_table
from panelwatch.session import materialize

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
#: Sequences open at once in a task, and pieces a task packs.
OPEN_SEQUENCES, TASK_PIECES = 1 << 15, 200_000
#: How the vocabulary splits text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts without two spaces in a row; having no look-ahead, it is faster.
SINGLY_SPACED_WORDS = WORDS.replace(r"\s+(?!\S)|\s+", r"\s")
SPACES = re.compile(r"\s\s")


def read_ranks(folder: str | None = None) -> bytes:
    """The byte-level vocabulary with its merge ranks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encoder(ranks: bytes, words: str = WORDS) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("bytes", pat_str=words, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def _cut(batches: Iterator[pa.RecordBatch], ranks: bytes, size: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    any_text, singly_spaced = encoder(ranks), encoder(ranks, SINGLY_SPACED_WORDS)
    for batch in batches:
        rows, piece, start, length, check, ids = [], [], [], [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            encode = (any_text if SPACES.search(text or "") else singly_spaced).encode_to_numpy
            tokens = np.append(encode(text or "", disallowed_special=()), END_OF_TEXT).astype("<u4")
            cuts = [0, *range(len(tokens) % size or size, len(tokens) + 1, size)]
            for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                rows.append(row), piece.append(n), start.append(a), length.append(b - a)
                check.append(zlib.crc32(tokens[a:b]))
                if keep_ids:
                    ids.append(tokens[a:b].astype(np.int32))
        columns = {"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int32())), "piece": pa.array(piece, pa.int32()),
                   "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(check, pa.int64())}
        if keep_ids:
            columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
        yield pa.RecordBatch.from_pydict(columns)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS,
                    keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``size`` tokens of every document (NULL text: empty),
    each document ended by its own token.  Longer documents are cut so that
    only the first piece can be short.  ``keep_ids`` adds the token ids."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    cut = partial(_cut, ranks=read_ranks(tokenizer_dir), size=size, keep_ids=keep_ids)
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class OpenSequences:
    """Sequences with room left, filed by free space."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.bits = self.open = self.made = 0

    def take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        self.open -= 1
        if not self.by_free[free]:
            self.bits ^= 1 << free
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece: the open sequence it fills best, or a new one."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(free)
        else:
            free, sequence = self.size, self.made
            self.made += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
            if self.open > self.most:
                self.take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.size - free


def _pack(batches: Iterator[pa.RecordBatch], size: int, most: int) -> Iterator[pa.RecordBatch]:
    sequences, first = OpenSequences(size, most), TaskContext.get().partitionId() << 40
    for batch in batches:
        placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
        yield batch.append_column("sequence_id", pa.array([first + s for s, _ in placed], pa.int64())) \
            .append_column("offset", pa.array([o for _, o in placed], pa.int64()))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, most: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with the sequence each goes to and its place there.

    Every task packs its own share, large enough that the sequences left open
    at its end do not matter.  A piece must be 1 to ``size`` long."""
    tasks = -(-pieces.count() // TASK_PIECES) or 1
    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece")) \
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(partial(_pack, size=size, most=most), f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a training sequence.
    An empty table gives an empty result; repeated rows are packed each."""
    return pack(materialize(document_pieces(docs, tokenizer_dir, keep_ids=keep_ids)))


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
