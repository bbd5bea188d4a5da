"""Gold tables and exports against the cross-check SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from bayt.plans import warehouse as W
from bayt.plans import warehouse_sql as sql
from tests.oracle import assert_same_rows, duckdb_frame


def test_compat_category_and_facts_match_sql(cleaned, sf001):
    facts, compat = W.build_fact_compat(cleaned.silver)
    assert_same_rows(compat, duckdb_frame(sql.DIM_CATEGORY_COMPAT_SQL, sf001), ["prix_category_id"])
    assert_same_rows(facts, duckdb_frame(sql.BUILD_FACT_COMPAT_SQL, sf001), ["annonce_id"])
