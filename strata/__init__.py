"""strata: layered clickstream, commerce and online-school analytics on Spark.

The package is organised the way a warehouse is:

* ``sources``   turn raw feeds (log lines, JSON lines, change logs, topics) into typed DataFrames;
* ``functions`` hold column expressions (masking, decoding, percentages, row keys);
* ``operators`` are reusable DataFrame operators (sliding counts, top-k per group, pattern
  matching, interval merging, versioned tables, prefix scans);
* ``plans``     compose operators into the reporting jobs of each business domain;
* ``streaming`` runs the same plans as Structured Streaming queries with checkpoints and sinks.
"""

from strata.session import get_session, load_table

__all__ = ["get_session", "load_table"]
