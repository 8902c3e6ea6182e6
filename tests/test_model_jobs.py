import duckdb
import pytest
from pyspark.sql import functions as F

from offerlift.operators import models as M
from offerlift.operators.features import customer_snapshot
from offerlift.plans import  panel_jobs
from offerlift.plans.context import Campaign


def test_forest_finds_an_effect_that_depends_on_the_customer(spark):
    # Made up for the test: the offer adds 20 for customers under 40 and takes 5 from all others.
    rows = spark.range(4000).select(
        (F.col("id") % 60 + 20).alias("age"), (F.col("id") % 7 < 3).cast("int").alias("W")
    ).withColumn("y", 30 + F.col("W") * F.when(F.col("age") < 40, 20).otherwise(-5))
    for arm in (0, 1):
        rows = M.predict(rows, M.fit_forest(rows.where(F.col("W") == arm), ["age"], "y"), ["age"], f"y{arm}")
    gain = rows.groupBy((F.col("age") < 40).alias("young")).agg(F.avg(F.col("y1") - F.col("y0")).alias("gain")).collect()
    assert {r["young"]: r["gain"] for r in gain} == pytest.approx({True: 20, False: -5}, abs=1)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], (4, 2, 0.75, 5 / 6)),
        ([(0, 0.5), (1, 0.5), (1, 0.5)], (3, 2, 0.5, 2 / 3)),
        ([(1, 0.5)], (1, 1, None, None)),
        ([], (0, 0, None, None)),
    ],
)
def test_ranking_metrics_by_hand(spark, rows, expected):
    found = M.ranking_metrics(spark.createDataFrame(rows, "y_response int, p double")).first()
    assert tuple(found) == pytest.approx(expected)


def test_probability_bins_are_closed_on_the_right(spark):
    rows = spark.createDataFrame([(0, 0.0), (1, 0.5), (0, 0.51), (1, 1.0)], "y_response int, p double")
    assert {r["bin"]: r["n"] for r in M.calibration_table(rows).collect()} == {1: 1, 5: 1, 6: 1, 10: 1}


def test_flat_events_keep_an_empty_kind(spark, tmp_path):
    payload = "struct<`offer id`: string, offer_id: string, amount: double, reward: double>"
    log = spark.createDataFrame([("a", "", None, 1.0)], f"account_id string, event string, value {payload}, time_since_test_start double")
    log.write.parquet(str(tmp_path / "customer_events.parquet"))
    assert panel_jobs.ingest_events(spark, str(tmp_path)).first()["event"] == ""


def test_spend_without_an_offer_is_predicted_once_for_all_types(spark, small_dir):
    c = Campaign.of(spark, small_dir)
    scores = M.uplift_scores(customer_snapshot(c.features, c.waves), c.offers, c.uplift_models)
    assert all("base-spend" in file for file in scores.inputFiles())


def test_rows_keep_their_place_in_the_trees(spark):
    rows = spark.range(200).select((F.col("id") % 20).alias("x"), (F.col("id") % 20 * 2.0).alias("y"))
    assert M.fit_forest(rows, ["x"], "y").getCacheNodeIds()
