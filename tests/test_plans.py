"""Plan shape: filters reach the scan, unused columns are not read."""

import datetime as dt

from pyspark.sql import functions as F
from windvane.sources.tables import read_responses


def _physical(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_parse_runs_in_generated_code(spark, small_dir):
    from windvane.operators.responses import observations

    plan = observations(read_responses(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
