"""Current bids for pages in any order, delivered twice, and after a stop."""

from __future__ import annotations

import json
import random

from pyspark.sql import types as T

from tidemark.session import new_run_dir
from tidemark.streaming.buckets import BucketTable
from tidemark.streaming.current_bids import keep_bids_current

#: Pages made up for this test: bid numbers repeat within and across them.
BID = {"description": None, "postedDate": "p", "dueDate": None, "PSCCode": "1", "setAside": None}
PAGES = [{"search_id": s, "page": p, "fetched_at": f"2024-01-0{day}T10:00:00.000001Z", "error": None, "details": None,
          "result": [BID | {"bidNumber": n, "description": f"{s}{p}{i}"} for i, n in enumerate(numbers)]}
         for s, p, day, numbers in [("a", 1, 1, ["x", "y", "x"]), ("a", 2, 3, ["x", None]), ("b", 1, 3, ["x", "z"]), ("b", 2, 2, ["y"]), ("b", 3, 2, [])]]
FAILED = {"search_id": "c", "page": 1, "fetched_at": "2024-01-09T10:00:00Z", "result": None, "error": "Request failed", "details": "busy"}


def _rows(frame):
    return {r.bidNumber: (r.description, r.dueDate, r.first_fetched_at.day, r.last_fetched_at.day, r.copies) for r in frame.collect()}


def test_any_arrival_gives_the_same_bids(spark, tmp_path):
    expected = {"x": ("b10", None, 1, 3, 4), "y": ("b20", None, 1, 2, 2), "z": ("b11", None, 3, 3, 1)}
    for seed in range(3):
        landing, out = tmp_path / str(seed), new_run_dir(spark, "test")
        landing.mkdir()
        pages = random.Random(seed).sample([*PAGES, FAILED], 6)
        for i, page in enumerate(pages[:3]):
            (landing / f"{i}.json").write_text(json.dumps(page))
        keep_bids_current(spark, str(landing), out, buckets=3, max_files_per_trigger=1 + seed)
        for i, page in enumerate(pages[1:]):  # two pages come once more after the stop
            (landing / f"later-{i}.json").write_text(json.dumps(page))
        assert _rows(keep_bids_current(spark, str(landing), out, buckets=3, max_files_per_trigger=2)) == expected
        assert [tuple(r)[:4] for r in spark.read.parquet(f"{out}/rejects").collect()] == [("c", 1, "Request failed", "busy")]


def test_present_rows_are_read_from_their_newest_folders_only(spark):
    table = BucketTable(spark, f"{new_run_dir(spark, 'test')}/rows", T.StructType([T.StructField("id", T.StringType())]), "id", 1)
    for batch_id in range(3):
        table.write(spark.createDataFrame([(f"{batch_id}",)], "id string"), batch_id, [0])
    present = table.read()
    assert [r.id for r in present.collect()] == ["2"]
    assert len(present.inputFiles()) == 1
    table.write(spark.createDataFrame([], "id string"), 3, [0])
    assert table.read().isEmpty() and table.read(before=0).isEmpty()
