"""Panels built from saved daily series."""

import os

import pytest

from hypewatch.plans.panel import daily_panel
from hypewatch.plans.series import panel_from_series, save_daily_series


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_panel_from_series_equals_the_panel(spark, data_dir, out_dir, size):
    root = os.path.join(data_dir, size)
    save_daily_series(spark, root, out_dir)
    got = panel_from_series(spark, out_dir)
    want = daily_panel(spark, root)
    assert got.dtypes == want.dtypes
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
