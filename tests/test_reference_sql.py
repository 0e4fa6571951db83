"""Every query with reference SQL returns exactly what the SQL returns in DuckDB."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duckdb_rows, rows_of
from quartier import jobs
from quartier.operators import ( labels,
                                records, zones)


def test_medium_scale_spatial_join(spark, medium_dir):
    assert_same_rows(rows_of(jobs.zone_category_counts(spark, medium_dir)),
                     duckdb_rows(zones.ZONE_CATEGORY_COUNTS_SQL, medium_dir))
