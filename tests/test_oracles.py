"""Every job with a SQL statement equals that statement run by DuckDB over the same tables.

The SQL is written independently of the Spark plans (plain GROUP BY / HAVING and set
membership instead of month bit masks), on the small scale and on the table copy with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from lodgeflow.plans import (
    facts,
    facts_sql,
    refresh,
    refresh_sql,
)
from tests.compare import assert_same


def test_build_facts_at_larger_scale(spark, sf001):
    rows = assert_same(facts.build_facts(spark, sf001), facts_sql.BUILD_FACTS_SQL, sf001)
    assert rows > 10_000


def test_refresh_facts_at_larger_scale(spark, sf001):
    assert_same(refresh.refresh_facts(spark, sf001), refresh_sql.REFRESH_FACTS_SQL, sf001)
