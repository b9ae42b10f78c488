"""Byte-level BPE: texts to token ids with character offsets, and back.

The vocabulary is a rank file: one base64 token and its rank a line.  The
tokenizers library works on characters, so every byte is written as one
printable character (the usual byte-level table) and a rank file becomes a
merge list: a token may be merged from any two parts that are tokens.

Splitting a text into pieces is cheap and pieces repeat a lot, so each Python
worker encodes a piece once and keeps its ids; texts are then put together
from these with numpy.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import models

from catalogflow.llm.words import Numbers

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# White space is listed so that it is the same set whatever the regex library counts as \s.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
KEPT_BYTES = 48_000_000  # memory for encoded pieces in a worker, about, before it starts anew
PIECE_COST = 160  # of which each piece takes so much besides its text


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 upwards."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def build_model(ranks: dict[bytes, int]) -> models.BPE:
    characters = byte_characters()

    def written(token: bytes) -> str:
        return "".join(characters[b] for b in token)

    merges = []
    for token in sorted(ranks, key=ranks.get):
        parts = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        merges += [(written(a), written(b)) for a, b in sorted(parts, key=lambda p: (ranks[p[0]], ranks[p[1]]))]
    return models.BPE(vocab={written(t): r for t, r in ranks.items()}, merges=merges, ignore_merges=True)


class PieceEncoder:
    """Encodes lists of texts; remembers pieces that it has seen, up to KEPT_BYTES."""

    def __init__(self, ranks: dict[bytes, int]):
        self.model = build_model(ranks)
        self.characters = dict(enumerate(byte_characters()))
        self.token_bytes = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(t) for t in ranks]
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.ids = self.at = np.zeros(0, np.int32)
        self.first = np.zeros(1, np.int64)  # piece k has ids[first[k]:first[k+1]]
        self.chars = np.zeros(0, np.int64)  # its length in characters

    def _learn(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        if not new:
            return
        raw = [p.encode() for p in new]
        found = [[t.id for t in self.model.tokenize(r.decode("latin-1").translate(self.characters))] for r in raw]
        n = np.array([len(f) for f in found])
        ids = np.fromiter(chain.from_iterable(found), np.int32, n.sum())
        # Bytes from 128 to 191 continue a character, so a token starts in the
        # character of the last other byte up to its own first byte.
        character = np.cumsum(np.frombuffer(b"".join(raw), np.uint8) & 0xC0 != 0x80) - 1
        size = self.token_bytes[ids]
        chars = np.array([len(p) for p in new])
        at = character[np.cumsum(size) - size] - np.repeat(np.cumsum(chars) - chars, n)
        self.ids, self.at = np.concatenate([self.ids, ids]), np.concatenate([self.at, at.astype(np.int32)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(n)])
        self.chars = np.concatenate([self.chars, chars])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts, the character at which each token starts (for
        a token inside a character, that character), and the texts' bounds in both."""
        if PIECE_COST * len(self.numbers) + 12 * int(self.chars.sum()) > KEPT_BYTES:
            self._forget()
        split = [np.fromiter(map(self.numbers.__getitem__, PIECES.findall(t)), np.int64) for t in texts]
        self._learn()
        pieces, sizes = np.concatenate([np.zeros(0, np.int64), *split]), np.array([len(p) for p in split], np.int64)
        n = self.first[pieces + 1] - self.first[pieces]
        ends, chars = np.cumsum(np.append(0, n)), np.cumsum(np.append(0, self.chars[pieces]))
        bounds = np.cumsum(np.append(0, sizes))
        take = np.repeat(self.first[pieces] - ends[:-1], n) + np.arange(ends[-1])
        begins = chars[:-1] - np.repeat(chars[bounds[:-1]], sizes)
        return self.ids[take], self.at[take] + np.repeat(begins, n).astype(np.int32), ends[bounds]


def load_ranks(folder: str | None, file: str) -> dict[bytes, int]:
    """The rank file, read on the driver; every task gets it with the job."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as lines:
        return read_ranks(lines.readlines())


def encoding(ranks: dict[bytes, int], text_at: int) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """A function that adds token_ids and token_starts to a batch, given back in parts."""
    encoder = PieceEncoder(ranks)

    def add(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, text_at):
            ids, starts, bounds = encoder.encode(part.column(text_at).fill_null("").to_pylist())
            arrays = [pa.ListArray.from_arrays(bounds.astype(np.int32), x) for x in (ids, starts)]
            yield pa.RecordBatch.from_arrays([*part.columns, *arrays], [*part.schema.names, "token_ids", "token_starts"])

    return add


def decoding(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    """A function from arrays of token ids to the bytes that they stand for."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = pa.array(tokens, pa.large_binary())

    def join(ids: pa.Array) -> pa.Array:
        ids = ids.fill_null([]) if ids.null_count else ids
        pieces = table.take(ids.flatten())
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[: len(pieces) + 1]
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
        joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(np.ascontiguousarray(ends[bounds])), pieces.buffers()[2]])
        return joined.cast(pa.binary())

    return join


def encode(docs: DataFrame, text_column: str = "text", tokenizer_dir: str | None = None, rank_file: str = RANK_FILE, decoded: str | None = None) -> DataFrame:
    """Adds token_ids and token_starts (arrays of int) to every document.

    Special tokens' strings are ordinary text.  A null text counts as empty
    and has no tokens.  Columns of these two names are replaced.
    With `decoded`, a column of this name gets the bytes that the ids stand for,
    in the same pass.
    tokenizer_dir defaults to the environment variable TOKENIZER_DIR.
    """
    docs = docs.drop("token_ids", "token_starts", *[decoded] * bool(decoded))
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(tokenizer_dir, rank_file))
    text_at = docs.columns.index(text_column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        add, join = encoding(ranks.value, text_at), decoding(ranks.value) if decoded else None
        for part in chain.from_iterable(map(add, batches)):
            yield part.append_column(decoded, join(part.column("token_ids"))) if decoded else part

    added = {c: F.lit(None).cast("array<int>") for c in ("token_ids", "token_starts")} | ({decoded: F.lit(None).cast("binary")} if decoded else {})
    return docs.mapInArrow(scan, docs.withColumns(added).schema)


def slices(batch: pa.RecordBatch, text_at: int, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about `most` bytes of text, one row at least.

    Encoding a part needs some 40 times its size in memory.
    """
    size = np.cumsum(pc.binary_length(batch.column(text_at)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def decode(encoded: DataFrame, tokenizer_dir: str | None = None, rank_file: str = RANK_FILE, into: str = "decoded") -> DataFrame:
    """Adds the bytes that token_ids stand for, as a binary column.

    Tokens may end inside a character, so bytes are joined first; cast the
    column to string for the text.  Null ids give no bytes.
    """
    encoded = encoded.drop(into)
    ranks = encoded.sparkSession.sparkContext.broadcast(load_ranks(tokenizer_dir, rank_file))
    ids_at = encoded.columns.index("token_ids")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join = decoding(ranks.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, join(batch.column(ids_at))], [*batch.schema.names, into])

    return encoded.mapInArrow(scan, encoded.withColumn(into, F.lit(None).cast("binary")).schema)
