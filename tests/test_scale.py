"""Results that must not change with the size or length of the input."""

import json

from pyspark.sql import functions as F

from catalogflow.functions.ranking import ranked
from catalogflow.functions.text import compact_json
from catalogflow.llm.line_dedup import remove_repeated_lines
from catalogflow.llm.ngram_join import group_documents


def test_ranks_are_exact_on_many_rows(spark, tmp_path):
    n = 300_000
    rows = spark.range(n).select(F.lit("s").alias("source"), F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    ranked(rows, ["source"], ["key"], out="place", partitions=12).write.parquet(str(tmp_path / "ranked"))
    out = spark.read.parquet(str(tmp_path / "ranked"))
    assert out.agg(F.count("*"), F.countDistinct("place"), F.min("place"), F.max("place")).first() == (n, n, 0, n - 1)


def test_compact_json_takes_long_strings(spark):
    value = {"a": "x \\ \" y\n" * 150_000, "b": [1, " "]}
    df = spark.createDataFrame([(json.dumps(value, indent=2),)], "t string")
    assert df.select(compact_json(F.col("t"))).first()[0] == json.dumps(value, separators=(",", ":"))


def test_steps_leave_no_shuffle_files(spark):
    def on_disk():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName(): files.apply(i).length() for i in range(files.size())}

    lines = spark.range(4000).select((F.col("id") / 10).cast("long").alias("doc_id"), F.concat_ws(" ", *(F.sha2(F.concat("id", F.lit(f"-{i}")), 256) for i in range(6))).alias("line"))
    docs = lines.groupBy("doc_id").agg(F.array_join(F.collect_list("line"), "\n").alias("text")).checkpoint()
    for job in (remove_repeated_lines, group_documents):
        before = on_disk()
        assert job(docs) is not None
        left = sum(size for name, size in on_disk().items() if name not in before and name.endswith(".data"))
        assert left < 10_000  # the jobs shuffle over 100,000 bytes
