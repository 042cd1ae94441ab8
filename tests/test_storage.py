"""Raw store, staging table and mart writes."""

import datetime as dt
import glob
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from windvane.operators.responses import observations
from windvane.sources.snapshots import SnapshotStore
from windvane.sources.tables import read_responses


@pytest.fixture(scope="module")
def obs(spark, small_dir):
    return observations(read_responses(spark, small_dir)).cache()


def _files(root):
    return {p for p in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def files_of(rows):
    return {row[0] for row in rows.select(F.input_file_name()).distinct().collect()}


def bag(rows):
    return sorted(row.resp_id for row in rows.collect())


def test_compaction_keeps_rows_and_reduces_files(spark, obs, scratch):
    store = SnapshotStore(spark, f"{scratch}/store")
    day = obs.select("obs_day").first()[0]
    part, other = obs.where(F.col("obs_day") == day), obs.where(F.col("obs_day") != day)
    for h in range(0, 24, 6):
        store.append(part.where((F.hour("obs_ts") >= h) & (F.hour("obs_ts") < h + 6)))
    store.append(other)
    before, untouched = store.read([day]), files_of(store.read(set(store.days()) - {day}))
    assert len(files_of(before)) >= 4 and store.compact(day)
    after = store.read([day])
    assert len(files_of(after)) == 1 and bag(after) == bag(before) == bag(part)
    assert files_of(store.read(set(store.days()) - {day})) == untouched
    assert not store.compact(day)
    # A reader that started before still finds its files until they are removed.
    assert store.remove_replaced() == 0 and before.count() == part.count()
    assert store.remove_replaced(dt.timedelta(0)) >= 4 and bag(store.read()) == bag(obs)


def test_an_append_during_a_compaction_survives(spark, obs, scratch, monkeypatch):
    store, other = (SnapshotStore(spark, f"{scratch}/store") for _ in range(2))
    day = obs.select("obs_day").first()[0]
    parts = [obs.where((F.col("obs_day") == day) & (F.col("resp_id") % 4 == i)) for i in range(4)]
    store.append(parts[0])
    store.append(parts[1])
    write = store._write

    def slow_write(rows, files=None):
        """Between the compaction's reading and its switch, others append."""
        written = write(rows, files)
        other.append(parts[2])
        return written

    monkeypatch.setattr(store, "_write", slow_write)
    assert store.compact(day)
    monkeypatch.undo()
    assert bag(store.read()) == bag(parts[0].union(parts[1]).union(parts[2]))

    def beaten_write(rows, files=None):
        written = write(rows, files)
        assert other.compact(day)
        return written

    monkeypatch.setattr(store, "_write", beaten_write)
    assert not store.compact(day)
    monkeypatch.setattr(store, "_write", lambda rows, files: 1 / 0)
    other.append(parts[3])
    with pytest.raises(ZeroDivisionError):
        store.compact(day)
    assert bag(store.read()) == bag(obs.where(F.col("obs_day") == day))


def test_writers_at_the_same_time_lose_nothing(spark, obs, scratch):
    with ThreadPoolExecutor(6) as pool:
        stores = [SnapshotStore(spark, f"{scratch}/store") for _ in range(12)]
        list(pool.map(lambda i: stores[i].append(obs.where(F.col("resp_id") % 12 == i)), range(12)))
        list(pool.map(stores[0].compact, stores[0].days()))
    assert bag(stores[0].read()) == bag(obs)
