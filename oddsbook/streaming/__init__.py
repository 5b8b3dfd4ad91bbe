"""Structured Streaming jobs.

Every stream writes through ``foreachBatch``, append-only: each attempt at a
micro-batch has a folder of its own and is committed by a marker written last
(``oddsbook.sources.commits``), so a micro-batch that Spark replays after a
failure counts once.  Live tables are
streaming aggregations in update mode; their output is a change log, and the
current table is the latest row per key.
"""
