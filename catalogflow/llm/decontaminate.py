"""Benchmark items found in documents by greedy string tiling.

Documents and items that share a run of SEED words are compared: the longest
run of words common to both is marked as a tile, then the longest one among
words not yet marked, and so on down to SEED words.  Tiles may lie in any
order, so a passage whose parts were moved around is still caught.  An item
leaks into a document when tiles cover at least COVERAGE of its words.

Runs are compared by rolling hashes of lower-cased words, computed for whole
columns of texts at once; only documents that share a seed are tiled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.words import find_words, run_mask, runs_of

SEED = 5
COVERAGE = 0.5
BLOCK_BYTES = 16 << 20  # of benchmark text that is sent to the tasks at once
FILTER_BITS = 22


@dataclass
class Items:
    """Benchmark items in the form in which tasks look them up."""

    ids: pa.Array
    bounds: np.ndarray  # item k has the words bounds[k]:bounds[k+1]
    runs: np.ndarray  # the hash of the seed that starts at each word
    seeds: np.ndarray  # sorted hashes of all seeds
    place: np.ndarray  # the word at which each of them starts
    seen: np.ndarray  # whether a seed's hash starts with these bits

    @classmethod
    def of(cls, rows: pa.Table) -> Items:
        parts = list(find_words(rows.column("text").combine_chunks(), lower=True))
        codes = np.concatenate([np.zeros(0, np.uint64), *(p.code for p in parts)])
        bounds = np.cumsum(np.concatenate([[0], *(p.counts() for p in parts)]).astype(np.int64))
        place = np.flatnonzero(run_mask(bounds, len(codes), SEED))
        runs = runs_of(codes, SEED)
        order = np.argsort(runs[place], kind="stable")
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[runs[place] >> np.uint64(64 - FILTER_BITS)] = True
        return cls(rows.column("item_id").combine_chunks(), bounds, runs, runs[place][order], place[order], seen)


def spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers of the ranges low[k]:high[k], one range after the other."""
    n = high - low
    return np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


def run_starts(item: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (item, document) of equal seeds whose seeds before differ.

    Seeds are numbers from 0; -1 in the document stands for seeds that the
    item doesn't have.  The item's places are ordered by seed and the seed
    before, so those that only continue a run are skipped as one range.
    """
    span = item.max() + 2
    keys = item * span + np.concatenate([[-1], item[:-1]]) + 1
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], np.flatnonzero(doc >= 0)
    seed, before = doc[at], np.where(at > 0, doc[at - 1], -1)
    first, last = np.searchsorted(keys, seed * span), np.searchsorted(keys, (seed + 1) * span)
    same = np.searchsorted(keys, seed * span + before + 1)
    after = np.where(before < 0, same, np.searchsorted(keys, seed * span + before + 1, "right"))
    places = np.concatenate([spread(first, same), spread(after, last)])
    return order[places], np.concatenate([np.repeat(at, same - first), np.repeat(at, last - after)])


def shared_runs(item: np.ndarray, doc: np.ndarray) -> list[tuple[int, int, int]]:
    """Longest runs of words common to an item and a document, given the hash of
    each of their seeds: (words, place in the item, place in the document).

    Only the ends of runs are looked up, never each pair of equal seeds, which
    would be far too many where one word is repeated over and over.
    """
    seeds, own = np.unique(item, return_inverse=True)
    found = np.minimum(np.searchsorted(seeds, doc), len(seeds) - 1)
    found = np.where(seeds[found] == doc, found, -1)
    i, j = run_starts(own, found)
    i_last, j_last = run_starts(own[::-1], found[::-1])
    i_last, j_last = len(item) - 1 - i_last, len(doc) - 1 - j_last
    starts, ends = np.lexsort((i, j - i)), np.lexsort((i_last, j_last - i_last))  # the k-th start belongs to the k-th end
    return list(zip((i_last[ends] - i[starts] + SEED).tolist(), i[starts].tolist(), j[starts].tolist(), strict=True))


def tile(runs: list[tuple[int, int, int]], item_words: int, doc_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (words, place in the item, place in the document) out of shared runs.

    Equal lengths go to the earlier place in the item, then in the document.
    """
    matches = [(-size, i, j) for size, i, j in runs]
    heapq.heapify(matches)
    in_item, in_doc, tiles, free = np.zeros(item_words, bool), np.zeros(doc_words, bool), [], item_words
    while matches and free >= SEED:
        size, i, j = heapq.heappop(matches)
        size = -size
        taken = np.flatnonzero(in_item[i : i + size] | in_doc[j : j + size])
        if not len(taken):
            in_item[i : i + size] = in_doc[j : j + size] = True
            free -= size
            tiles.append((size, i, j))
            continue
        edges = np.concatenate([[-1], taken, [size]])
        wide = np.flatnonzero(np.diff(edges) > SEED)
        for a, b in zip(edges[wide] + 1, edges[wide + 1], strict=True):  # what is still free goes back in line
            heapq.heappush(matches, (-int(b - a), i + int(a), j + int(a)))
    return tiles


def leaks_of(seeds: np.ndarray, items: Items, coverage: float) -> list[dict]:
    """The items that leak into one document, given the hash of each of its seeds."""
    own = np.unique(seeds[items.seen[seeds >> np.uint64(64 - FILTER_BITS)]])
    place = items.place[spread(np.searchsorted(items.seeds, own, "left"), np.searchsorted(items.seeds, own, "right"))]
    found = []
    for k, shared in zip(*np.unique(np.searchsorted(items.bounds, place, "right") - 1, return_counts=True), strict=True):
        start, end = int(items.bounds[k]), int(items.bounds[k + 1])
        size = end - start
        if shared * SEED < coverage * size:
            continue  # even tiles that never overlap would cover too little
        tiles = tile(shared_runs(items.runs[start : end - SEED + 1], seeds), size, len(seeds) + SEED)
        covered = sum(t[0] for t in tiles)
        if covered >= coverage * size:
            found.append({"item_id": items.ids[k].as_py(), "item_words": size, "covered_words": covered, "tiles": [{"words": w, "item_at": i, "doc_at": j} for w, i, j in tiles]})
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Adds `leaks` to every document: the benchmark items it contains.

    Each leak has item_id, item_words, covered_words and its tiles (words,
    item_at, doc_at, counted in words).  benchmark has item_id and text; it
    is sent to the tasks in blocks of about BLOCK_BYTES.  Items and texts of
    fewer than SEED words, or null, match nothing.  Repeated rows are judged
    one by one.  A column named leaks is replaced.
    """
    docs = docs.drop("leaks")
    text_at = docs.columns.index("text")
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    blocks = 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    kind = f"array<struct<item_id:{item_type},item_words:int,covered_words:int,tiles:array<struct<words:int,item_at:int,doc_at:int>>>>"
    out = docs.withColumn("leaks", F.lit(None).cast(kind))
    schema = out.schema
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(Items.of(rows))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                earlier = batch.column(batch.num_columns - 1)
                leaks = [x.as_py() or [] for x in earlier] if earlier.null_count < len(earlier) else [[] for _ in range(len(earlier))]
                for words in find_words(batch.column(text_at), lower=True):
                    seeds = runs_of(words.code, SEED)
                    seeds[~run_mask(words.bounds, len(words.code), SEED)] = 0
                    hits = np.flatnonzero(items.seen[seeds >> np.uint64(64 - FILTER_BITS)])
                    for k in np.unique(np.searchsorted(words.bounds, hits, "right") - 1):
                        own = seeds[words.bounds[k] : max(words.bounds[k], words.bounds[k + 1] - SEED + 1)]
                        leaks[words.first + k] += leaks_of(own, items, coverage)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, earlier.type)], batch.schema.names)

        out = out.mapInArrow(scan, schema)
    return out
