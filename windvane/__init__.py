"""windvane: hourly weather observations as Spark jobs.

Landed current-weather responses are validated and flattened into typed
observations, stored as day-partitioned Parquet, staged into a partitioned
warehouse table, and published as wide marts that compare cities hour by hour.
Everything is expressed with the DataFrame API so Catalyst can prune, push down
and plan the work; only the HTTP fetch runs Python on executors.
"""

__version__ = "0.1.0"
