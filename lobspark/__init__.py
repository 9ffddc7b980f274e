"""lobspark: limit-order-book dataset engineering on Apache Spark.

Operators are plain ``DataFrame -> DataFrame`` functions grouped by concern:

* ``lobspark.sources``    -- table readers, file-name catalogs and writers.
* ``lobspark.functions``  -- column expressions (prices, spreads, depth text, local time).
* ``lobspark.operators``  -- book replay, depth replay, quality statistics, dataset splits,
  broker-feed flattening and skew-safe ordered scans.
* ``lobspark.plans``      -- end-to-end jobs that read tables by name from a folder.
* ``lobspark.streaming``  -- Structured Streaming ingest and stateful replays.
"""

from lobspark.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
