"""Load-health reports over the raw tables, against their reference SQL."""

from __future__ import annotations

import pytest

from sitelens.plans import ingest
from sitelens.plans import reference_sql as R
from tests.conftest import compare_with_sql

CASES = [
    ("raw_load_freshness", ingest.raw_load_freshness, R.RAW_LOAD_FRESHNESS_SQL),
    ("raw_null_violations", ingest.raw_null_violations, R.RAW_NULL_VIOLATIONS_SQL),
    ("check_report_has_data", ingest.check_report_has_data, R.CHECK_REPORT_HAS_DATA_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(job(spark, data_dir), sql, data_dir)
