"""Landing-store listing and SQL over the committed repository views."""

import os

from pyspark.sql import functions as F
from oddsbook.sources.tables import open_repository, register_views


def test_sql_over_committed_views(spark, odd_dir):
    repo = open_repository(spark, odd_dir)
    register_views(repo)
    got = spark.sql(
        "SELECT count(*) AS n FROM market_instance WHERE lower(market_type) = :t",
        args={"t": "match_odds"}).collect()[0].n
    expected = repo.instances().filter(F.lower("market_type") == "match_odds").count()
    assert got == expected
