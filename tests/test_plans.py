"""Physical plans: built-in expressions only, no pair-producing joins, and
hour-bounded reads prune partitions."""

import re
import tempfile

import pytest
from postflow.plans import  landing, lines

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def _plan(df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


def test_scans_read_only_needed_columns(spark, sf_tiny):
    plan = _plan(landing.user_activity(spark, sf_tiny))
    assert "author_username" not in plan.split("ReadSchema")[1].split("\n")[0]
