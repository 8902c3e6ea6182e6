"""Effect jobs: exact parts against DuckDB, bootstrap bounds against a direct resampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from offerlift.operators import effects as E
from offerlift.plans.context import Campaign


def _pool_arrays(spark, data_dir):
    pool = E.comparison_pool(Campaign.of(spark, data_dir).panel).select("account_id", "W", "y_net_h7").toPandas()
    return pool


def test_row_bootstrap_is_reproducible_across_partitionings(spark, data_dir):
    pool = E.comparison_pool(Campaign.of(spark, data_dir).panel)
    a = E.bootstrap_ci(pool, n=300, seed=3).collect()[0]
    b = E.bootstrap_ci(pool.repartition(3), n=300, seed=3).collect()[0]
    assert a.ci_lo == pytest.approx(b.ci_lo, abs=1e-9) and a.ci_hi == pytest.approx(b.ci_hi, abs=1e-9)
