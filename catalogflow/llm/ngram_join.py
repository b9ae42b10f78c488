"""Groups of near-duplicate documents by a Jaccard join on word 5-grams.

Two documents link when the Jaccard similarity of their shingle sets is at
least SIMILARITY percent; a group is everything reachable by links.  The join
finds every link between different sets that can matter for a group:

1. Documents with equal sets are one from the start.
2. Shingles are ordered by rarity.  Linked sets share one of the first
   n - ceil(0.8 n) + 1 shingles, and two of the first n - ceil(0.8 n) + 2.
   Small sets are found by all pairs of their first shingles, which few others
   have; large sets have too many pairs and are found by the inverted lists of
   single shingles.  The boundary size is the one with the least total cost.
3. Sets that meet in a pair or a list are gathered around its first member,
   in blocks of bounded size.  Their first shingles rule out most that only
   share a passage; the rest are compared whole.  Well connected sets go first,
   and then only sets outside the largest group need a comparison, so copies of
   one text cost a few passes, not all pairs.
4. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.llm.words import STEP, Words, find_words, mix, run_mask, runs_of
from catalogflow.session import broadcast_if_small, shuffles_freed, work_path

SHINGLE = 5
SIMILARITY = 80  # percent
LEAST = 4  # smaller sets link only if they are equal
PLACES = 1 << 16  # shingle counts are kept for this many hash values
LARGEST_SMALL = 120  # sizes up to here may count as small
BLOCK = 1_000_000  # first shingles, over all sets of one part of a gathering, that a task compares at once


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and hash of every shingle; a text with fewer words is one shingle."""
    whole = np.flatnonzero(run_mask(words.bounds, len(words.code), SHINGLE))
    text, code = [np.searchsorted(words.bounds, whole, "right") - 1], [runs_of(words.code, SHINGLE)[whole]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(words.counts() == n)
        text.append(short)
        code.append(mix(runs_of(words.code, n)[words.bounds[short]] + np.uint64(n)) if len(short) else np.zeros(0, np.uint64))
    return np.concatenate(text), np.concatenate(code)


def places(code: np.ndarray) -> np.ndarray:
    """The place in the shingle counts of each hash: its first bits, so that a shortened hash has the same."""
    return (code >> np.uint64(code.itemsize * 8 - 16)).astype(np.int64)


def needed(n: np.ndarray) -> np.ndarray:
    """How many of n shingles a linked set must share at least."""
    return -(-n * SIMILARITY // 100)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each of PLACES hash values occur in the corpus."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(PLACES, np.int64)
        for batch in batches:
            for words in find_words(batch.column("text"), lower=True):
                n += np.bincount(places(shingles(words)[1]), minlength=PLACES)
        yield pa.record_batch({"place": np.flatnonzero(n).astype(np.int32), "n": n[n > 0]})

    rows = docs.select("text").mapInArrow(scan, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(PLACES, np.int64)
    counts[rows.column("place").to_numpy()] = rows.column("n").to_numpy()
    return counts


def signatures(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """id, n (set size), key (of the whole set), prefix (its rarest shingles,
    as many as pairs need) and lists (the estimated length of their inverted lists).

    The prefix keeps the first half of each hash: shingles that share it only
    make more candidates, and their order is the same.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, usual = shared.value, np.median(shared.value)
        for batch in batches:
            for words in find_words(batch.column("text"), lower=True):
                text, code = shingles(words)
                often = counts[places(code)]
                order = np.lexsort((code, often, text))
                text, code, often = text[order], code[order], often[order]
                new = np.ones(len(code), bool)
                new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
                text, code, often = text[new], code[new], often[new]
                n = np.bincount(text, minlength=len(words))
                bounds = np.concatenate([[0], np.cumsum(n)])
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(code))])
                first = np.where(n >= LEAST, n - needed(n) + 2, 0)
                place = np.arange(len(code)) - np.repeat(bounds[:-1], n)
                in_prefix = place < np.repeat(first, n)
                ends = np.concatenate([[0], np.cumsum(np.minimum(first, n))]).astype(np.int32)
                length = np.bincount(text[in_prefix], np.maximum(often[in_prefix] - usual, 1), minlength=len(words))
                yield pa.record_batch({
                    "id": batch.column("id").slice(words.first, len(words)),
                    "n": n.astype(np.int64),
                    "key": mix(total[bounds[1:]] - total[bounds[:-1]] + n.astype(np.uint64)).view(np.int64),
                    "prefix": pa.ListArray.from_arrays(ends, (code[in_prefix] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    "lists": length.astype(np.float64),
                })

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(scan, f"id {id_type}, n long, key long, prefix array<int>, lists double")


def boundary(sets: DataFrame) -> int:
    """The size up to which sets count as small: least pairs written plus list entries read."""
    rows = sets.where(F.col("n") >= LEAST).groupBy(F.least("n", F.lit(LARGEST_SMALL + 1)).alias("n")).agg(F.count(F.lit(1)).alias("sets"), F.sum("lists").alias("lists")).collect()
    n, found, lists = (np.array([float(r[c]) for r in rows]) for c in ("n", "sets", "lists"))
    pairs = found * (n - needed(n) + 2) * (n - needed(n) + 1) / 2
    costs = {size: pairs[needed(n) <= size].sum() + lists[n > size].sum() for size in range(LEAST - 1, needed(np.int64(LARGEST_SMALL)))}
    return min(costs, key=costs.get)


def entries(sets: DataFrame, small: int) -> DataFrame:
    """id and word: a pair or single shingle under which the set can be found.

    Two sets of which one is small are found by pairs, so sets up to the
    largest size that links with a small one are written as pairs too.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n").to_numpy()
            prefixes = batch.column("prefix")
            codes, bounds = prefixes.flatten().to_numpy().view(np.uint32).astype(np.uint64), np.concatenate([[0], np.cumsum(np.maximum(prefixes.value_lengths().to_numpy(), 0))])
            rows, words = [], []
            for n in np.unique(sizes):
                own = np.flatnonzero(sizes == n)
                length = int(bounds[own[0] + 1] - bounds[own[0]])
                prefix = codes[bounds[own][:, None] + np.arange(length)]
                if needed(n) <= small:
                    a, b = np.triu_indices(length, 1)
                    words.append(mix(np.minimum(prefix[:, a], prefix[:, b]) * STEP + np.maximum(prefix[:, a], prefix[:, b])).ravel())
                    rows.append(np.repeat(own, len(a)))
                if n > small:
                    words.append(mix(prefix[:, : length - 1]).ravel())
                    rows.append(np.repeat(own, length - 1))
            if rows:
                yield pa.record_batch({"id": batch.column("id").take(pa.array(np.concatenate(rows))), "word": np.concatenate(words).view(np.int64)})

    id_type = sets.schema["id"].dataType.simpleString()
    return sets.where(F.col("n") >= LEAST).select("id", "n", "prefix").mapInArrow(scan, f"id {id_type}, word long")


def of_like_sizes(met: DataFrame, sizes: DataFrame) -> DataFrame:
    """id, hub: gatherings split wherever no set has a size between two that could link.

    A long text shares passages with many others, but few are as long.
    """
    by_size = Window.partitionBy("hub").orderBy("n", "id")
    apart = F.coalesce(100 * F.lag("n").over(by_size) < SIMILARITY * F.col("n"), F.lit(False)).cast("int")
    split = met.join(sizes, "id").withColumn("apart", apart).withColumn("range", F.sum("apart").over(by_size))
    of_range = Window.partitionBy("hub", "range")
    found = split.select("id", F.min("id").over(of_range).alias("first"), F.max("id").over(of_range).alias("last"))
    return found.where("first != last").select("id", F.col("first").alias("hub")).distinct().checkpoint()


def gatherings(found: DataFrame, sets: DataFrame) -> DataFrame:
    """id, hub, part, other: sets to compare, in blocks.

    Whatever shares a word is gathered at the smallest id that has it, and
    moves on to the hub that this one is gathered at itself.  Only sets of like
    sizes stay together.  A gathering whose
    prefixes have more than BLOCK shingles is dealt into parts, and every two
    parts meet.
    """
    so_far = Window.partitionBy("word").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = found.select("id", F.first("id").over(so_far).alias("hub")).where("id != hub").distinct().checkpoint()
    sizes = sets.select("id", "n", F.size("prefix").alias("length")).checkpoint()
    met = of_like_sizes(met.union(met.select("hub", "hub").distinct()), sizes)
    for _ in range(2):
        onward = met.groupBy("id").agg(F.min("hub").alias("next")).withColumnRenamed("id", "hub")
        met = met.join(onward, "hub").select("id", F.col("next").alias("hub")).distinct()
    met = of_like_sizes(met, sizes)
    parts = met.join(sizes, "id").groupBy("hub").agg(F.ceil(F.sum("length") / BLOCK).cast("int").alias("parts"))
    dealt = met.join(parts, "hub").withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("id", "hub", F.least("own", "other").alias("part"), F.greatest("own", "other").alias("other"))


@dataclass
class Sets:
    """Sets of ordered tokens laid out for inverted-list scans; sizes are those of the whole sets."""

    sizes: np.ndarray
    own: np.ndarray  # set k has token[own[k]:own[k+1]], ascending
    token: np.ndarray
    starts: np.ndarray  # token t is in the sets lists[starts[t]:starts[t+1]]
    lists: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray], sizes: np.ndarray, rank: np.ndarray | None = None) -> Sets:
        """rank orders the tokens of all sets, one after another; by default their own value does."""
        token = np.unique(np.concatenate(sets) if rank is None else rank, return_inverse=True)[1]
        own = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        owner = np.repeat(np.arange(len(sets)), np.diff(own))
        order = np.argsort(token, kind="stable")
        return cls(sizes, own, token, np.searchsorted(token[order], np.arange(token.max() + 2)), owner[order])

    def shared_with(self, x: int) -> np.ndarray:
        """How many tokens each set shares with set x, counted over the inverted lists of x."""
        mine = self.token[self.own[x] : self.own[x + 1]]
        n = self.starts[mine + 1] - self.starts[mine]
        at = np.repeat(self.starts[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(self.lists[at], minlength=len(self.sizes))

    def linked(self, x: int) -> np.ndarray:
        """Which whole sets link with x."""
        shared = self.shared_with(x)
        return 100 * shared >= SIMILARITY * (self.sizes + self.sizes[x] - shared)

    def may_link(self, x: int) -> np.ndarray:
        """Which sets may link with x, judged by the first tokens of each.

        Up to the last token known of both sets, all tokens that only one of
        them has are known; linked sets differ in few.
        """
        shared = self.shared_with(x)
        span, sets = int(self.token.max()) + 1, np.arange(len(self.sizes))
        mine = self.token[self.own[x] : self.own[x + 1]]
        last = self.token[self.own[1:] - 1]
        upto = np.minimum(last, mine[-1])
        known = np.searchsorted(self._keys(span), sets * span + upto, "right") - self.own[:-1]
        apart = known + np.searchsorted(mine, upto, "right") - 2 * shared
        return (shared > 0) & ((100 + SIMILARITY) * apart <= (100 - SIMILARITY) * (self.sizes + self.sizes[x]))

    def _keys(self, span: int) -> np.ndarray:
        if not hasattr(self, "keys"):
            self.keys = np.repeat(np.arange(len(self.sizes)), np.diff(self.own)) * span + self.token
        return self.keys


def groups_of(sets: Sets, near: Callable[[int], np.ndarray]) -> np.ndarray:
    """For each set the number of the first set in its group; near(x) tells what is next to x.

    Only sets outside the group that is largest now need a look: whatever joins
    two groups has an end there.  Another group may become the largest later, so
    this is asked anew each time.  Sets made of common tokens, which have most
    neighbours, go first.
    """
    n = len(sets.sizes)
    group, done = np.arange(n), np.zeros(n, bool)
    common = np.diff(sets.starts)[sets.token]
    order = np.argsort(-np.add.reduceat(common, sets.own[:-1]) / np.diff(sets.own), kind="stable")
    while True:
        todo = order[~done[order] & (group[order] != np.bincount(group).argmax())]
        if not len(todo):
            return group
        x = todo[0]
        joined = np.unique(np.append(group[near(x)], group[x]))
        group[np.isin(group, joined)] = joined[0]
        done[x] = True


def promising(sets: DataFrame, met: DataFrame, counts: Broadcast) -> DataFrame:
    """id, hub, part, other, root: gatherings cut down to groups whose sets may link by their prefixes."""
    gathered = sets.select("id", "n", "prefix").join(broadcast_if_small(met), "id").select("hub", "part", "other", "id", "n", "prefix")
    dealt = gathered.repartition("hub", "part", "other").sortWithinPartitions("hub", "part", "other", "id")

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            prefixes = batch.column("prefix")
            codes, ends = prefixes.flatten().to_numpy().view(np.uint32), np.cumsum(prefixes.value_lengths().to_numpy())
            yield from zip(*(batch.column(c).to_pylist() for c in ("hub", "part", "other", "id", "n")), np.split(codes, ends[:-1]), strict=True)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, members in groupby(rows_of(batches), key=lambda m: m[:3]):
            _, _, _, ids, sizes, prefixes = zip(*members, strict=True)
            codes = np.concatenate(prefixes)
            names, name = np.unique(codes, return_inverse=True)
            order = np.lexsort((names, counts.value[places(names)]))
            rank = np.empty(len(names), np.int64)
            rank[order] = np.arange(len(names))
            laid = Sets.of(list(prefixes), np.array(sizes), rank[name])
            group = groups_of(laid, laid.may_link)
            rows = np.flatnonzero(np.bincount(group, minlength=len(group))[group] > 1)
            fixed = {c: pa.array([v] * len(rows), t) for c, v, t in zip(("hub", "part", "other"), block, (id_kind, pa.int32(), pa.int32()), strict=True)}
            yield pa.record_batch({"id": pa.array([ids[i] for i in rows], id_kind), **fixed, "root": group[rows].astype(np.int32)})

    id_kind = sets.select("id").limit(0).toArrow().schema.field("id").type
    id_type = sets.schema["id"].dataType.simpleString()
    return dealt.mapInArrow(scan, f"id {id_type}, hub {id_type}, part int, other int, root int")


def links(docs: DataFrame, met: DataFrame) -> DataFrame:
    """a, b: pairs of linked ids that connect each group within a block."""
    block = ["hub", "part", "other", "root"]
    gathered = docs.join(broadcast_if_small(met), "id").select(*block, "id", "text")
    dealt = gathered.repartition(*block).sortWithinPartitions(*block, "id")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            blocks = list(zip(*(batch.column(c).to_pylist() for c in (*block, "id")), strict=True))
            for words in find_words(batch.column("text"), lower=True):
                text, code = shingles(words)
                order = np.argsort(text, kind="stable")
                parts = np.split(code[order], np.cumsum(np.bincount(text, minlength=len(words)))[:-1])
                for k, part in enumerate(parts):
                    *place, i = blocks[words.first + k]
                    yield tuple(place), i, np.unique(part)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members in groupby(sets_of(batches), key=lambda m: m[0]):
            _, ids, sets = zip(*members, strict=True)
            laid = Sets.of(list(sets), np.array([len(s) for s in sets]))
            group = groups_of(laid, laid.linked)
            rows = np.flatnonzero(group != np.arange(len(group)))
            yield pa.record_batch({"a": pa.array([ids[i] for i in rows], id_kind), "b": pa.array([ids[i] for i in group[rows]], id_kind)})

    id_kind = docs.select("id").limit(0).toArrow().schema.field("id").type
    id_type = docs.schema["id"].dataType.simpleString()
    return dealt.mapInArrow(scan, f"a {id_type}, b {id_type}")


def components(edges: DataFrame) -> DataFrame:
    """id, component: the smallest id connected with each id that has an edge.

    Each round links every node's larger neighbours, then its smaller ones,
    to the smallest of them, until nothing changes; a component is then a star
    around its smallest id.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(lowest.select("a", F.col("m").alias("b")))
        edges = small.distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now


def group_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, n_shingles (distinct) and component_id, the smallest
    id in its group.

    Words are runs of characters other than ASCII white space, with A-Z as
    a-z.  A text with fewer than SHINGLE words is one shingle; a null or blank
    text has none and is alone.  Rows with a null id take no part and have no
    component; rows that repeat an id are one document each with that id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.struct(F.col(id_column).alias("doc"), F.xxhash64(id_column, text_column).alias("row")).alias("id"), F.col(text_column).alias("text"))
    with shuffles_freed(spark):
        path = work_path(spark, "signatures")
        counts = spark.sparkContext.broadcast(shingle_counts(docs))
        signatures(docs, counts).write.parquet(path)
        sets = spark.read.parquet(path).select("id.*", "n", "key", "prefix", "lists")
        filled = sets.where("n > 0 and doc is not null")
        firsts = filled.groupBy("key").agg(F.min(F.struct("doc", "row")).alias("first")).select("key", "first.*").checkpoint()
        # Sets are compared under the hash of their id and text, as one id can stand for several texts.
        distinct = filled.withColumnRenamed("row", "id").join(firsts.select(F.col("row").alias("id")), "id", "left_semi").dropDuplicates(["id"])
        met = gatherings(entries(distinct, boundary(distinct)), distinct).checkpoint()
        linked = components(links(docs.select("id.row", "text").withColumnRenamed("row", "id"), promising(distinct, met, counts).checkpoint()))
        members = linked.union(linked.select("component", "component").distinct()).toDF("row", "group").join(firsts, "row").checkpoint()
    least = members.groupBy("group").agg(F.min("doc").alias("component"))
    of_member = members.join(broadcast_if_small(least), "group").select("key", "component")
    of_key = firsts.join(of_member, "key", "left").select("key", F.coalesce("component", "doc").alias("component"))
    out = sets.select("doc", "n", "key").join(of_key, "key", "left")
    component = F.when((F.col("n") > 0) & F.col("doc").isNotNull(), F.col("component")).otherwise(F.col("doc"))
    return out.select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"))
