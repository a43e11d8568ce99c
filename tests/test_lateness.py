"""Windowed call counts with late rows, on made-up calls cut into micro-batches in several ways."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from reviewlens.sources.versions import read_table
from reviewlens.streaming import jobs

COLUMNS = "row_no long, started_at timestamp, model_id string, device string, n_items int, latency_ms double, status string"


def _calls() -> list[tuple]:
    draw, start = random.Random(1), dt.datetime(2025, 5, 1)
    out = []
    for i in range(300):
        minutes = i + draw.choice([0, 0, 0, -30, -59, -61, -200, 90 if i % 50 == 0 else 0])
        status = draw.choice(["ok", "ok", "error"])
        out.append((i, start + dt.timedelta(minutes=minutes), draw.choice("ab"), "cpu", draw.randint(1, 9), None if i % 7 == 0 else 2.5, status))
    return out


def _brute_force(calls: list[tuple]) -> list[tuple]:
    found, top = {}, dt.datetime.min
    for _, at, model, device, items, ms, status in calls:
        if top == dt.datetime.min or at >= top - dt.timedelta(hours=1):
            own = found.setdefault((at - dt.timedelta(minutes=at.minute % 10), model, device), [0, 0, 0, None])
            own[0] += 1
            own[1] += status == "error"
            if status == "ok":
                own[2] += items
                own[3] = own[3] if ms is None else (own[3] or 0) + ms
        top = max(top, at)
    return sorted((*k, *v) for k, v in found.items())


@pytest.mark.parametrize("cuts, span", [([300], 7), ([1, 80, 81, 300], 100_000)])
def test_late_calls_do_not_depend_on_the_batches(spark, scratch_dir, cuts, span, monkeypatch):
    monkeypatch.setattr(jobs, "SPAN", span)
    calls, first = _calls(), 0
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    stream = spark.readStream.schema(COLUMNS).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/calls/*")
    for i, cut in enumerate(cuts):
        spark.createDataFrame(calls[first:cut], COLUMNS).orderBy(F.rand(1)).coalesce(1).write.parquet(f"{scratch_dir}/calls/{i}")
        first = cut
        jobs.inference_call_windows(stream, table, checkpoint)
    # Lost track of what was done: the same batches come again and add nothing.
    jobs.inference_call_windows(stream, table, f"{checkpoint}-new")
    rows = read_table(spark, table).drop("window_end").collect()
    assert sorted(map(tuple, rows)) == _brute_force(calls)
