"""oddsbook: betting-exchange market history on Apache Spark.

The library turns archived, time-stamped exchange feeds (one folder of
JSON-lines market files per match) into a repository of events, market
runners ("instances") and per-second rate ticks, and answers dashboard and
reporting questions over that repository with DataFrame and Spark SQL
operations.

Sub-packages:

* ``sources``    -- reading tables, landed text files, tar archives, the
                    landing-store listing, manifests and JDBC/Kafka sinks.
* ``functions``  -- column expressions shared by the jobs (keys, times,
                    literal team matching, captions).
* ``operators``  -- DataFrame-to-DataFrame building blocks (parsing,
                    replay order, normalisation, peaks, settlement, ...).
* ``plans``      -- complete jobs of ``(spark, root, ...) -> DataFrame``.
* ``streaming``  -- Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
