"""Selecting requisite rows for structuring: filters, lookups, bounded and
sampled runs, the key ledger and batch assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.functions import text as T
from catalogflow.functions.ranking import ranked

BATCH_SIZE = 12
FIRST_N = 2500


def has_requisites(rows: DataFrame) -> DataFrame:
    """Rows whose requisites, stripped, are not '', 'N/A' or (any case) 'none'."""
    t = T.strip("requisites")
    return rows.filter(F.col("requisites").isNotNull() & ~t.isin("", "N/A") & (F.lower(t) != "none"))


def lookup_course(rows: DataFrame, code: str) -> DataFrame:
    """All rows whose course_code matches `code` ignoring case and padding.
    No match is an error."""
    key = code.strip().upper()
    found = rows.filter(F.upper(T.strip("course_code")) == F.lit(key))
    if found.isEmpty():
        raise LookupError(f"no requisite row for course code {code!r}")
    return found


def strip_boilerplate(rows: DataFrame) -> DataFrame:
    """cleaned = requisites without ADVICE sentences and the SUFFIX clause;
    rows left empty are dropped; raw keeps the original."""
    kept = has_requisites(rows)
    cleaned = T.strip_boilerplate_text(F.col("requisites"))
    return kept.select(
        "row_no", "source", "course_code", F.col("requisites").alias("raw"), cleaned.alias("cleaned")
    ).filter(F.col("cleaned") != "")


def first_n(rows: DataFrame, n: int = FIRST_N, order: str = "row_no") -> DataFrame:
    """The n rows first in file order (a top-n: each task keeps n rows)."""
    return rows.orderBy(order).limit(n)


def sample_n(rows: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, count) rows, uniformly, reproducible for a seed and
    independent of partitioning: rows are ordered by a seeded hash of their
    key and the n smallest kept (a top-n, no full sort)."""
    h = F.xxhash64(F.lit(seed), F.col("row_no"))
    return rows.withColumn("_h", h).orderBy("_h", "row_no").limit(n).drop("_h")


def done_keys(ledger: DataFrame, kind: str = "processed") -> DataFrame:
    """Distinct (source, course_code) with the given ledger kind, stripped,
    blank keys dropped."""
    k = T.strip("course_code")
    return (
        ledger.filter(F.col("ledger") == kind)
        .select("source", k.alias("course_code"))
        .filter(F.col("course_code") != "")
        .distinct()
    )


def key_ledger(ledger: DataFrame) -> DataFrame:
    k = T.strip("course_code")
    return (
        ledger.withColumn("course_code", k)
        .filter(F.col("course_code") != "")
        .groupBy("source", "ledger", "course_code")
        .agg(F.min("logged_at").alias("first_logged_at"), F.count("*").alias("entries"))
    )


def pending_rows(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows whose stripped code is not a processed key of the same source.
    'failed' entries do not count; null codes stay pending."""
    done = done_keys(ledger).withColumnRenamed("course_code", "_done")
    cond = (rows["source"] == done["source"]) & (T.strip(rows["course_code"]) == done["_done"])
    return rows.join(done, cond, "left_anti")


def assign_batches(rows: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Consecutive batches of `size` rows per source in row_no order, ranked
    without a per-source window."""
    r = ranked(rows, ["source"], ["row_no"])
    return r.select(
        "row_no",
        "source",
        F.floor(F.col("rank") / size).cast("long").alias("batch_no"),
        (F.col("rank") % size).cast("int").alias("pos_in_batch"),
    )


def union_sources(records: DataFrame, sources: list[str] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Rows of the named sources (all when None), and the listed names that
    have no rows (None when no list was given)."""
    if sources is None:
        return records, None
    chosen = records.filter(F.col("source").isin(sources))
    names = records.sparkSession.createDataFrame([(s,) for s in sources], "source string")
    absent = names.join(chosen.select("source").distinct(), "source", "left_anti")
    return chosen, absent
