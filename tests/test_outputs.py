"""Writing outputs: CSV run folders, catalog tables, the command line, lexicon files."""

import os
import uuid
from collections import Counter

import pytest
from chartsift.plans.sinks import read_csv_table, write_csv, write_files
from chartsift.session import scratch_dir


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_csv_files_hold_a_bounded_number_of_rows(spark):
    out = scratch_dir(spark, "test-csv-files")
    write_csv(spark.range(0, 9_000, 1, 1), out)
    parts = [f for f in os.listdir(out.replace("file:", "")) if f.startswith("part-")]
    assert len(parts) == 3
    assert rows(read_csv_table(spark, out, "id long")) == rows(spark.range(9_000))


def test_tasks_write_files(spark):
    out = scratch_dir(spark, "test-files")
    content = {"a/one.bin": b"\x00\xff\n", "a/two.bin": b"2", "b/c/three.bin": bytes(range(256)) * 5_000}
    write_files(spark.createDataFrame(list(content.items()), "path string, content binary").repartition(3), out)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(out).collect()
    assert {r["path"].split(out.rsplit("/", 1)[1] + "/")[1]: bytes(r["content"]) for r in found} == content
