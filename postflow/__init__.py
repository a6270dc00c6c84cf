"""Spark-native analytics for streams of social posts.

The package turns saved search responses and JSON post lines into an
hour-partitioned landing table, keeps an author and a post dimension, and
computes hourly facts (post and author counts, verified activity, text
length, hashtags and the most mentioned country).  Every transform is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
the same code serves batch jobs and Structured Streaming queries.

Sub-packages:

* ``functions``  column expressions (time parsing, tokens, hashtags, JSON)
* ``sources``    readers, catalog tables and sinks
* ``operators``  DataFrame transforms (dimensions, mentions, facts, ...)
* ``streaming``  Structured Streaming jobs
* ``plans``      runnable jobs that read a folder of tables
"""

from postflow.schemas import HOUR_KEY

__all__ = ["HOUR_KEY"]
