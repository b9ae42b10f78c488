"""Counts of the tokens that a piece vocabulary (sentencepiece BPE) gives texts.

Only counts are needed, so no text is encoded one by one.  Many pre-tokens lie
in one array of symbols, and merges run for all of them at once: in each step
every pre-token's lowest-ranked pair of neighbours becomes one symbol, until no
pair is left.  The symbols that survive are the tokens; one that the vocabulary
lacks counts as its UTF-8 bytes.

A pre-token is a run of spaces with the letters after it.  Each worker remembers
the counts of the pre-tokens it has seen, up to a bounded size.  In a pre-token
of many symbols a pair needs to be lowest only among the symbols that could ever
become one token with it, so long runs without spaces take few steps, too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from catalogflow.llm.byte_bpe import slices
from catalogflow.llm.words import Numbers

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in the vocabulary
PRE_TOKENS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
KEPT_CHARACTERS = 8_000_000  # a worker forgets its pre-tokens once they have more characters than this
NONE = np.int32(1 << 30)  # the rank of neighbours that don't merge


@dataclass
class Merges:
    """What a vocabulary merges; symbols are numbered by rank.

    symbols: each code point's symbol; a code point that is no piece has the
    number of all pieces.  pairs and ranks: keys of two symbols, ascending, and
    the symbol that they become.  early: pieces that are part of an earlier
    one.  reach: how many symbols away a merge can still matter.
    """

    symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    early: np.ndarray
    reach: int

    @classmethod
    def of(cls, pieces: list[str]) -> Merges:
        """pieces: those that merges may form and single characters, first ranks first."""
        rank = {p: i for i, p in enumerate(pieces)}
        symbols = np.full(0x110000, len(pieces), np.int32)
        pairs, early = [], np.zeros(len(pieces) + 1, bool)
        for piece, i in rank.items():
            if len(piece) == 1:
                symbols[ord(piece)] = i
            for at in range(1, len(piece)):
                a, b = rank.get(piece[:at]), rank.get(piece[at:])
                if a is not None and b is not None:
                    pairs.append((a * (len(pieces) + 1) + b, i))
                    for part, length in ((a, at), (b, len(piece) - at)):
                        early[part] |= length > 1 and part > i
        keys, ranks = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        return cls(symbols, keys, ranks.astype(np.int32), early, 3 * max(map(len, pieces), default=1))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each two neighbours become, or NONE."""
        if not len(self.pairs):
            return np.full(len(left), NONE)
        keys = left.astype(np.int64) * len(self.early) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NONE)


def lowest_before(rank: np.ndarray, owner: np.ndarray, reach: int) -> np.ndarray:
    """For each pair, the lowest rank among the `reach` pairs before it in its own pre-token."""
    near, span = rank.copy(), 1  # the lowest of `span` pairs, the own one included
    while 2 * span <= reach:
        near[span:] = np.minimum(near[span:], np.where(owner[span:] == owner[:-span], near[:-span], NONE))
        span *= 2
    before = np.full(len(rank), NONE)
    for back in (1, 1 + reach - span):
        before[back:] = np.minimum(before[back:], np.where(owner[back:] == owner[:-back], near[:-back], NONE))
    return before


def chosen_pairs(rank: np.ndarray, owner: np.ndarray, merges: Merges) -> np.ndarray:
    """The places whose pair is merged now; none of them overlap.

    Equal pairs that overlap, as in a run of one letter, are merged from the
    left, every other one.  A piece that is part of an earlier one may bring up
    a lower rank, so of these only the first is merged.
    """
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    size = np.diff(np.append(starts, len(owner)))
    ready = (rank == np.repeat(np.minimum.reduceat(rank, starts), size)) & (rank < NONE)
    single = merges.early[np.minimum(rank, len(merges.early) - 1)] & (rank < NONE)
    ones = np.flatnonzero(ready & single)
    ready[ones[1:][owner[ones[1:]] == owner[ones[:-1]]]] = False
    far = np.flatnonzero(np.repeat(size > merges.reach, size))
    if len(far):
        near, own = rank[far], owner[far]
        before = lowest_before(near, own, merges.reach)
        after = lowest_before(near[::-1], own[::-1], merges.reach)[::-1]
        ready[far] = (near < NONE) & (near <= after) & (near <= before) & ~(single[far] & (near == before))
    run_starts = np.append(True, (rank[1:] != rank[:-1]) | (owner[1:] != owner[:-1]))
    first = np.flatnonzero(run_starts)[np.cumsum(run_starts) - 1]
    waits = np.append(0, np.cumsum(~ready & ~single))
    free = waits[:-1] == waits[first]  # nothing before it in its run has to wait
    return np.flatnonzero(ready & (single | (free & ((np.arange(len(rank)) - first) % 2 == 0))))


def count_pieces(words: list[str], merges: Merges) -> np.ndarray:
    """How many tokens each pre-token becomes."""
    n = np.zeros(len(words), np.int64)
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    symbol, owner = merges.symbols[points], np.repeat(np.arange(len(words)), [len(w) for w in words])
    unknown = symbol == len(merges.early) - 1
    extra = (points[unknown] > 0x7F).astype(np.int64) + (points[unknown] > 0x7FF) + (points[unknown] > 0xFFFF)
    n += np.bincount(owner[unknown], extra, len(words)).astype(np.int64)

    def with_next(symbol: np.ndarray, owner: np.ndarray) -> np.ndarray:
        rank = np.full(len(symbol), NONE)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = merges.rank_of(symbol[inside], symbol[inside + 1])
        return rank

    rank = with_next(symbol, owner)
    while len(symbol):
        going = np.bincount(owner, rank < NONE, len(words)) > 0
        n += np.where(going, 0, np.bincount(owner, minlength=len(words)))
        stays = going[owner]
        symbol, owner, rank = symbol[stays], owner[stays], rank[stays]
        if not len(symbol):
            break
        merged = chosen_pairs(rank, owner, merges)
        symbol[merged] = rank[merged]
        left = np.ones(len(symbol), bool)
        left[merged + 1] = False
        place = np.cumsum(left) - 1
        symbol, owner, rank = symbol[left], owner[left], rank[left]
        touched = np.zeros(len(symbol) + 1, bool)  # the last place is for the one before the first
        touched[place[merged]] = touched[place[merged] - 1] = True
        changed = np.flatnonzero(touched[:-1])
        after = np.minimum(changed + 1, len(symbol) - 1)
        same = (owner[after] == owner[changed]) & (after > changed)
        rank[changed] = np.where(same, merges.rank_of(symbol[changed], symbol[after]), NONE)
    return n


class Counter:
    """Counts tokens of lists of texts; remembers the pre-tokens it has counted."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.n, self.held = Numbers(), np.zeros(0, np.int64), 0

    def count(self, texts: list[str]) -> np.ndarray:
        if self.held > KEPT_CHARACTERS:
            self._forget()
        split = [np.fromiter(map(self.numbers.__getitem__, PRE_TOKENS.findall(SPACE + t.replace(" ", SPACE)) if t else ()), np.int64) for t in texts]
        new, self.numbers.new = self.numbers.new, []
        self.held += sum(map(len, new))
        self.n = np.append(self.n, count_pieces(new, self.merges))
        totals = np.append(0, np.cumsum(self.n[np.concatenate([np.zeros(0, np.int64), *split])]))
        return np.diff(totals[np.cumsum([0, *map(len, split)])])


def load_merges(path: str) -> Merges:
    """The merges of a sentencepiece BPE model that keeps texts as they are and
    marks their start with a space.  Raises ValueError for other models."""
    model = SentencePieceProcessor(model_file=path)
    usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
    merges = Merges.of([model.id_to_piece(i) for i in sorted(usual, key=lambda i: (-model.get_score(i), i))])
    probes = ["a", "  Two  words éﬁ ", "1234 \U0001f9ea\tx\n\n", "don't  "]
    if any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in usual) or [len(x) for x in model.encode(probes)] != Counter(merges).count(probes).tolist():
        raise ValueError(f"{path} is not a byte-fallback BPE model over unchanged text")
    return merges


def count_tokens(docs: DataFrame, text_column: str = "text", limit: int = 4096, tokenizer_dir: str | None = None, model_file: str = MODEL_FILE) -> DataFrame:
    """Adds n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) to every document.

    Texts are counted whole, without tokens for their begin and end; special
    tokens' strings are ordinary text.  A null or empty text has no tokens.
    Columns of these names are replaced; repeated rows are counted each.
    tokenizer_dir defaults to the environment variable TOKENIZER_DIR.
    """
    docs = docs.drop("n_bytes", "n_tokens", "over_limit")
    merges = docs.sparkSession.sparkContext.broadcast(load_merges(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], model_file)))
    text_at = docs.columns.index(text_column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(merges.value)
        for batch in batches:
            for part in slices(batch, text_at):
                n = counter.count(part.column(text_at).fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(n)], [*part.schema.names, "n_tokens"])

    counted = docs.mapInArrow(scan, docs.withColumn("n_tokens", F.lit(None).cast("long")).schema)
    n_bytes = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    return counted.select(*docs.columns, n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
