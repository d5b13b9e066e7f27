"""Finding and repairing readings that changed behind the cursors."""

from __future__ import annotations

import pytest

from airledger.plans.reconcile import SERVICE_DIFFERENCES, service_reconcile
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_differences_are_found_once_and_repaired(spark, work, scale):
    first = service_reconcile(spark, data_dir(scale), work).collect()
    assert_same_rows(first, duck(scale).sql(SERVICE_DIFFERENCES).fetchall())
    # Withdrawn readings stay stored, so they alone are found again.
    again = service_reconcile(spark, data_dir(scale), work).collect()
    assert_same_rows(again, [row for row in first if row.status == "withdrawn"])
