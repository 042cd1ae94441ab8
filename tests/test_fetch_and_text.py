"""Request addresses, object keys and the fetch with a stand-in transport."""

import datetime as dt

from pyspark.sql import functions as F
from windvane.functions.time import to_obs_ts


def test_stamp_text_ignores_offset(spark):
    df = spark.createDataFrame(
        [("2026-03-01T05:00:00+00:00",), ("2026-03-01T05:00:00+03:00",), ("2026-03-01T05:17:03.250000+00:00",), ("junk",)],
        "t string",
    )
    got = [r[0] for r in df.select(to_obs_ts(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 3, 1, 5), dt.datetime(2026, 3, 1, 5), dt.datetime(2026, 3, 1, 5, 17, 3, 250000), None]
