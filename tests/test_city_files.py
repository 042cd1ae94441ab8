"""One file per city and day, on rows made up for the tests."""

import os

from pyspark.sql import functions as F
import pyarrow.parquet as pq

from windvane.functions.time import iso_stamp
from windvane.schema import MEASURE_NAMES
from windvane.sources.city_files import read_city_files, write_city_files

NAMES = ["Saint Aurelle", "São Ébène", "50% Hill+Vale", "a", "A"]


def rows_of(spark, n):
    cities = F.element_at(F.array(*map(F.lit, NAMES)), (F.col("id") % len(NAMES) + 1).cast("int"))
    measures = [(F.col("id").cast("double") if name == "temp" else F.lit(None)).alias(name) for name in MEASURE_NAMES]
    return spark.range(n).select(F.concat(cities, F.lit("/"), cities, F.lit("_2026-03-08_temp.parquet")).alias("object_key"), F.format_string("%05d", "id").alias("date"), *measures)


def test_each_key_has_exactly_one_file_with_the_same_columns(spark, scratch):
    root, rows = f"{scratch}/out", rows_of(spark, 25_000)
    assert write_city_files(rows.repartition(6), root) == 25_000
    assert write_city_files(rows, root) == 25_000  # again: the same files are replaced
    files = sorted(os.path.relpath(os.path.join(folder, name), root) for folder, _, names in os.walk(root) for name in names)
    assert files == sorted(f"{name}/{name}_2026-03-08_temp.parquet" for name in NAMES)
    tables = [pq.read_table(f"{root}/{file}") for file in files]
    assert len({str(table.schema) for table in tables}) == 1 and tables[0].column_names == ["date", *MEASURE_NAMES]
    assert all(table["date"].to_pylist() == sorted(table["date"].to_pylist()) for table in tables)
    back = read_city_files(spark, root)
    assert back.exceptAll(rows.select(back.columns)).count() == 0 and back.count() == 25_000


def test_an_interrupted_write_leaves_nothing_to_read(spark, scratch):
    failing = rows_of(spark, 100).withColumn("temp", F.when(F.col("date") == "00099", F.raise_error(F.lit("made-up failure")).cast("double")).otherwise(F.col("temp")))
    try:
        write_city_files(failing, f"{scratch}/out")
        raise AssertionError("the failure went unnoticed")
    except Exception as error:
        assert "made-up failure" in str(error)
    assert read_city_files(spark, f"{scratch}/out").count() == 0


def test_run_times_keep_their_fraction_in_any_time_zone(spark):
    stamps = ["2026-03-08 02:30:00", "2026-03-08 02:30:00.25", "2026-03-08 23:59:59.000001"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # has no 02:30 on that day
    try:
        rows = spark.createDataFrame([(s,) for s in stamps], "s string").select(iso_stamp(F.col("s").cast("timestamp_ntz"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in rows] == ["2026-03-08T02:30:00+00:00", "2026-03-08T02:30:00.250000+00:00", "2026-03-08T23:59:59.000001+00:00"]
