"""ledgerline: stream-and-table analytics for event topics on Apache Spark.

The library turns topic dumps (one row per record, with partition, offset
and record time) into the relations a banking event platform maintains:
parsed and routed transaction streams, account tables rebuilt from a
changelog, stream-stream, stream-table and table-table joins, and windowed
login and transaction counts.  Every operator is a function from DataFrame to
DataFrame, so the same logic runs as a batch job over stored history or as a
Structured Streaming query over a live topic.

Sub-packages:

* ``functions`` - column expressions (literal split, 1-based field access,
  strict decimal parsing, masking, JSON scalar reads, zone-aware formatting).
* ``sources``   - readers and decoders for the three topics, the
  record-level error stream, and JSON encoders for output topics.
* ``operators`` - routing, changelog folding, joins and windows.
* ``plans``     - the named jobs built from those operators.
* ``streaming`` - long-running versions of the jobs with checkpoints.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
