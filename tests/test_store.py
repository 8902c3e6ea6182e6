"""Versioned tables: a rewrite leaves earlier results alone, and a write that stopped is not read."""

import os

import pytest

from offerlift.plans import panel_jobs
from offerlift.sources import load_parquet, load_table, save_parquet, save_table


def test_results_outlive_a_rewrite(spark, tmp_path):
    path = str(tmp_path / "table")
    save_parquet(spark.range(3), path)
    before = load_parquet(spark, path)
    save_parquet(spark.range(10, 15), path)
    assert sorted(r.id for r in before.collect()) == [0, 1, 2]
    assert load_parquet(spark, path).count() == 5


def test_a_write_that_stopped_midway_is_not_read(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        load_parquet(spark, path)
    save_parquet(spark.range(3), path)
    os.remove(os.path.join(save_parquet(spark.range(9), path), "_SUCCESS"))
    assert load_parquet(spark, path).count() == 3


def test_catalog_tables_switch_to_the_new_version(spark, tmp_path):
    path, name = str(tmp_path / "table"), "versioned_numbers"
    save_table(spark.range(3), name, path)
    before = load_table(spark, name)
    save_table(spark.range(7), name, path)
    assert before.count() == 3 and load_table(spark, name).count() == 7
    save_table(spark.range(2).selectExpr("id", "id * 2 AS twice"), name, path)
    assert load_table(spark, name).columns == ["id", "twice"] and before.count() == 3


def test_tables_of_others_are_never_replaced(spark, tmp_path):
    spark.range(4).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError):
        save_table(spark.range(1), "someone_elses", str(tmp_path / "table"))
    assert spark.table("someone_elses").count() == 4


def test_data_folders_keep_apart(spark, data_dir, small_dir):
    first = panel_jobs.ingest_profiles(spark, data_dir)
    second = panel_jobs.ingest_profiles(spark, small_dir)
    assert first.count() > second.count() > 0
