"""Every query with a reference statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.operators import reference_sql, reference_sql_names
from tests.oracle import assert_matches_sql

JSON_COLUMNS = {"read_saved_reports": ("element",), "save_report": ("report_file",)}


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, name)
    assert_matches_sql(job(spark, sf001), reference_sql(name), sf001, JSON_COLUMNS.get(name, ()))
