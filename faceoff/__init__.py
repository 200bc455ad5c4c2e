"""faceoff: league and sales analytics as Spark DataFrame jobs.

The library turns a raw shot feed (one row per shot attempt) into game results,
playoff records, regular-season standings and a range of league, shooting and
feed-quality reports, and answers publisher questions over a video-game sales
ledger.  Every analysis is a lazy function from DataFrames to a DataFrame built
from Spark's own operators, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation before every shuffle.

Layout:

* ``sources``   readers and writers for the feed, the sales ledger and the team list
* ``functions`` column expressions shared by several analyses (labels, points)
* ``operators`` reusable relational building blocks (team sides, ranking, dedup)
* ``plans``     the analyses themselves, DataFrame in, DataFrame out
* ``streaming`` continuous and batch-incremental maintenance of games and standings
* ``jobs``      one function per named query taking ``(spark, data_dir)``
"""

from faceoff.rules import AS_CODED, DOCUMENTED, Rules

__all__ = ["AS_CODED", "DOCUMENTED", "Rules"]
