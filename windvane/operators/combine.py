"""Union by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def combine(*frames: DataFrame) -> DataFrame:
    """UNION ALL aligned by name; missing columns become NULL and every row is kept."""
    if not frames:
        raise ValueError("combine needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
