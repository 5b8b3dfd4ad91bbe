"""Complete jobs: functions of ``(spark, root, ...)`` that return a DataFrame.

``root`` is the folder holding the input tables (``<root>/<name>.parquet``).
"""
