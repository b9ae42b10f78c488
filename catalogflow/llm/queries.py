"""Jobs over a folder of tables: each applies one operator to its whole table.

Long results (texts, token ids, spans) are returned as SHA-256 digests, so
that two runs can be compared; the operators return the real values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm import bisector_clusters, byte_bpe, chat, decontaminate, hard_negatives, language, licenses, line_dedup, ngram_join, quality, secrets, substring_dedup, token_counts
from catalogflow.sources.tables import read_table


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items: one row for each document and item."""
    found = decontaminate.find_leaks(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    leaks = found.select("doc_id", F.explode("leaks").alias("leak"))
    return leaks.select("doc_id", "leak.item_id", "leak.item_words", "leak.covered_words", F.size("leak.tiles").alias("n_tiles"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)  # spans of one kind
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind, *_ in secrets.KNOWN]
    base = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    return found.select("doc_id", *counts, digest(written(base)).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in documents, in reading order."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that nearly repeat an earlier line, and what is left without them."""
    left = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_removed", digest(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document left after removing 20-word sequences that occur earlier."""
    left = substring_dedup.remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", digest(F.col("kept")).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts, likeness to trusted documents and the verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    assessed = quality.assess(docs, quality.fit(docs, read_table(spark, data_dir, "labels")))
    return assessed.select(*(c for c in assessed.columns if c not in ("text", "score")), "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs, ~held_out)
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def chat_transcripts(conversations: DataFrame) -> DataFrame:
    """Digests of what can be read back from the transcripts of conversations (conv_id, turn, role, text).

    Every row is a message event of its own, so repeated rows are kept.
    """
    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.monotonically_increasing_id().alias("message"), F.lit("message").alias("kind"), "role", "text")
    written = chat.render(chat.fold_events(events))
    turns = written.select("conv_id", F.length("transcript").cast("long").alias("formatted_chars"), chat.read_turns(F.col("transcript")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(said).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        digest(learned).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate documents that every document belongs to."""
    return ngram_join.group_documents(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, and the bytes decoded from them."""
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "token_ids")
    return byte_bpe.decode(encoded).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def negatives_of_every_fiftieth(vectors: DataFrame) -> DataFrame:
    """Hard negatives for the vectors whose id is divisible by 50."""
    return hard_negatives.mine(vectors, F.col("vec_id") % 50 == 0)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all vectors, in exact arithmetic."""
    return bisector_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has, and whether it fits a context of 4,096."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
