"""Pack documents' token ids into rows of equal length, ready to train on.

Documents longer than a row are split without loss; what is left is packed by
best-fit decreasing: the longest piece first, each into the fullest row that
still takes it.  Rows come as binary little-endian id matrices with cumulative
segment lengths and position ids that start anew in every segment.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright._shipping import ship_by_value
from tabwright.io import read_table

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
#: Runs of white space from this length on would exhaust the tokenizer's stack, so they are encoded apart.
LONG_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def load_encoding(path: str, split: str = SPLIT):
    """A byte-level tokenizer from a rank file; the id after its last one is free for the end token."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Token ids of whole texts, whatever white space they hold."""

    def __init__(self, path: str) -> None:
        self.path, self.encoding, self.unsplit = path, load_encoding(path), None

    def encode(self, text: str) -> list[int]:
        """The ids that the tokenizer gives.

        Its pattern takes a run of white space as one piece, but leaves the last
        character to the word that follows.
        """
        ids, at = [], 0
        for run in LONG_RUN.finditer(text):
            if self.unsplit is None:
                self.unsplit = load_encoding(self.path, r"[\s\S]+")
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at:run.start()]) + self.unsplit.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:]) if at else self.encoding.encode_ordinary(text)


class CapacityTree:
    """Open rows by free space: a segment tree that finds the fullest row that still fits."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, free: int, row: int) -> None:
        self.rows.setdefault(free, []).append(row)
        self._change(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """(free space, row) with the least free space of at least ``size``, removed from the tree."""
        node = size + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):  # up, to the next subtree with rows
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return free, self.rows[free].pop()

    def _change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Indexes of the pieces in each row; every piece has 1 to ``length`` tokens."""
    tree, rows = CapacityTree(length), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take(sizes[i])
        if found is None:
            found = length, len(rows)
            rows.append([])
        free, row = found
        rows[row].append(i)
        if free > sizes[i]:
            tree.add(free - sizes[i], row)
    return rows


def pack_tokens(documents: DataFrame, ranks_path: str, length: int = 2048, chunk_tokens: int = 2_000_000,
                matrix_rows: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packed id matrices of all documents.

    Each task packs its documents in chunks of about ``chunk_tokens`` tokens, so
    it holds no more than one chunk and neighbours in the input stay close.
    Every document ends with the end token (the first id after the vocabulary),
    which also fills rows up.  Texts that are null or empty have no tokens and
    take no place; repeated rows are packed as often as they come.  White space
    of any length is kept.

    Returns one row per matrix of up to ``matrix_rows`` rows:

    * n_rows, length: the matrix's shape
    * ids: token ids, little-endian, 2 bytes each where the vocabulary allows, else 4
    * position_ids: the same shape and type, 0 at the start of every segment
    * cu_seqlens: per row, the ends of its segments, from 0; filling isn't counted
    * segments: per row, each segment's document id and first token in it
    """
    kind = documents.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(ranks_path)
        end = encoder.encoding.max_token_value + 1
        dtype = "<u2" if end < 1 << 16 and length <= 1 << 16 else "<u4"
        pieces: list[tuple] = []  # (document, first token, ids)
        held = 0
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                if not text:
                    continue
                ids = np.array([*encoder.encode(text), end], dtype=dtype)
                pieces += [(doc, at, ids[at:at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= chunk_tokens:
                    yield from _matrices(pieces, length, matrix_rows, end, dtype)
                    pieces, held = [], 0
        yield from _matrices(pieces, length, matrix_rows, end, dtype)

    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        pack, "n_rows int, length int, ids binary, position_ids binary, cu_seqlens array<array<int>>, "
              f"segments array<array<struct<id:{kind},start:long>>>")


def _matrices(pieces: list[tuple], length: int, matrix_rows: int, fill: int, dtype: str) -> Iterator[pd.DataFrame]:
    rows = best_fit_decreasing([len(ids) for _, _, ids in pieces], length)
    for at in range(0, len(rows), matrix_rows):
        part = rows[at:at + matrix_rows]
        ids, positions = np.full((len(part), length), fill, dtype=dtype), np.zeros((len(part), length), dtype=dtype)
        ends = []
        for r, row in enumerate(part):
            ends.append(np.cumsum([0, *(len(pieces[i][2]) for i in row)]).tolist())
            for i, start, end in zip(row, ends[-1], ends[-1][1:]):
                ids[r, start:end] = pieces[i][2]
                positions[r, start:end] = np.arange(end - start)
        yield pd.DataFrame({
            "n_rows": [len(part)], "length": [length], "ids": [ids.tobytes()], "position_ids": [positions.tobytes()],
            "cu_seqlens": [ends],
            "segments": [[[{"id": pieces[i][0], "start": pieces[i][1]} for i in row] for row in part]]})


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def packed_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Packed id matrices of all documents."""
    return pack_tokens(read_table(spark, root, "documents"), default_ranks())


ship_by_value(__name__)
