"""Reading the per-city file layout, with spaces in names and drifting types.

The files are made up for the test.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from windvane.sources.legacy_files import read_files, read_optional


def _write(root, city, day, speeds, gust_first=True):
    path = os.path.join(root, city, f"{city}_{day}_temp.parquet")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    n = len(speeds)
    cols = {
        "date": [f"{day}T{h:02d}:00:00+00:00" for h in range(n)],
        "temp": [1.5] * n, "feels_like": [1.0] * n, "temp_min": [0.5] * n, "temp_max": [2.0] * n,
        "pressure": [1012] * n, "humidity": [80] * n, "sea_level": [1012] * n, "grnd_level": [990] * n,
        "speed": speeds, "deg": [90] * n,
    }
    if gust_first:
        cols["gust"] = [3.0] * n
        cols["clouds"] = [40] * n
    else:
        cols["clouds"] = [40] * n
        cols["gust"] = [None] * n
    cols["rain"] = [None] * n
    cols["snow"] = [None] * n
    pq.write_table(pa.table(cols), path)


def test_glob_recovers_city_with_spaces_and_mixed_types(spark, scratch):
    _write(scratch, "Saint Aurelle", "2026-03-01", [1, 2, 3])
    _write(scratch, "Saint Vey+ère", "2026-03-01", [1.5, 2.5], gust_first=False)
    _write(scratch, "Brenik", "2026-03-01", [4.0])
    _write(scratch, "Saint Aurelle", "2026-03-02", [9.0])
    df = read_files(spark, scratch, "Saint", "2026-03-01")
    rows = df.collect()
    assert sorted({r["city"] for r in rows}) == ["Saint Aurelle", "Saint Vey+ère"]
    assert len(rows) == 5
    assert sorted(r["speed"] for r in rows) == [1.0, 1.5, 2.0, 2.5, 3.0]
    assert dict(df.dtypes)["speed"] == "double"
    assert {r["clouds"] for r in rows} == {40}


def test_glob_without_match_raises(spark, scratch):
    _write(scratch, "Brenik", "2026-03-01", [4.0])
    with pytest.raises(FileNotFoundError):
        read_files(spark, scratch, "Nowhere", "2026-03-01")


def test_optional_read_skips_missing_and_rejects_corrupt(spark, scratch):
    _write(scratch, "Brenik", "2026-03-01", [4.0, 5.0])
    df = read_optional(spark, scratch, "2026-03-01", ["Brenik", "Kestrow"])
    assert df.count() == 2
    empty = read_optional(spark, scratch, "2026-03-01", ["Kestrow"])
    assert empty.count() == 0 and "speed" in empty.columns
    bad = os.path.join(scratch, "Kestrow", "Kestrow_2026-03-01_temp.parquet")
    os.makedirs(os.path.dirname(bad), exist_ok=True)
    with open(bad, "wb") as f:
        f.write(b"not a parquet file")  # deliberately corrupted for the test
    with pytest.raises(Exception):
        read_optional(spark, scratch, "2026-03-01", ["Brenik", "Kestrow"]).count()


def test_many_files_are_opened_by_tasks_only(spark, scratch, monkeypatch):
    for i in range(300):
        _write(scratch, f"City {i}", "2026-03-01", [i] if i % 2 else [i + 0.5])
    monkeypatch.setattr(pq, "ParquetFile", None)  # in this process; tasks have their own
    df = read_files(spark, scratch, "City", "2026-03-01")
    assert sorted(row.speed for row in df.collect()) == [i if i % 2 else i + 0.5 for i in range(300)]
