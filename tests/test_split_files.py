"""Files read in blocks by several tasks give the lines and frames of the whole file."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from streamstats.sources.feed import capture_file_records, capture_records
from streamstats.sources.lines import read_text_files
from tests.conftest import rows_of


@pytest.fixture()
def small_blocks(spark):
    """Blocks of a few hundred bytes, so that a small file spreads over many tasks."""
    settings = {"spark.sql.files.maxPartitionBytes": "300b", "spark.sql.files.openCostInBytes": "1b"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_line_numbers_do_not_depend_on_blocks(spark, scratch_dir, small_blocks):
    rng = random.Random(5)
    texts = {"empty.txt": "", "feed.txt": "\n", "long.txt": "é" * 1500 + "\nend"}
    for k in range(3):
        texts[f"{k}.txt"] = "".join(rng.choice(["", "a b\r", "çé", "word " * 30]) + "\n" for _ in range(200)) + "tail" * k
    for name, text in texts.items():
        _write(scratch_dir, name, text)
    assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 10
    got = {(os.path.basename(r["path"]), r["line_no"]): r["value"] for r in rows_of(read_text_files(spark, scratch_dir))}
    want = {(name, i): line for name, text in texts.items() if text
            for i, line in enumerate(text.removesuffix("\n").split("\n"), 1)}
    assert got == want


def test_frames_cross_blocks(spark, scratch_dir, small_blocks):
    rng = random.Random(6)
    parts = ["data: {}", "data:x", "data", ": note", "event: message", "id: 4", "", "", "data:  two spaces", "data: " + "long " * 90, "database"]
    texts = {"none.txt": "data: unfinished\n", "blank.txt": "\n\n"}
    for k, end in enumerate(["\n", "\r\n", "\n"]):
        texts[f"{k}.txt"] = "".join(rng.choice(parts) + end for _ in range(300)) + "data: cut" * k
    for name, text in texts.items():
        _write(scratch_dir, name, text)
    paths = spark.read.text(scratch_dir, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("capture_id"), F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("received_at"))
    want = rows_of(capture_records(paths).orderBy("capture_id", "seq"))
    assert len(want) > 100
    assert rows_of(capture_file_records(spark, scratch_dir).orderBy("capture_id", "seq")) == want
