"""Keyed sensor-stream analytics on Spark.

Every public function maps DataFrames to DataFrames, so jobs compose with
``df.transform``.  Order-dependent results (running aggregates, alerts,
watermarks) take arrival order from an explicit column instead of relying on
the order rows happen to be read in, which keeps batch runs repeatable and
lets a batch replay and a streaming run of the same input agree.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
