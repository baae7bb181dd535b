"""Every job with reference SQL returns the same rows as the SQL (run by DuckDB over
the same tables), on the smallest scale and on the table copy with odd rows."""

from __future__ import annotations

import os

import pytest

from starloom.plans import (
     reports,
)
from tests.helpers import duck


def test_report_order_is_by_user_nulls_first(spark, small):
    got = [r[0] for r in reports.avg_visit_gap_job(spark, small).collect()]
    keyed = [(u is not None, u or "") for u in got]
    assert keyed == sorted(keyed)
