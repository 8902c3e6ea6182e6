"""Whole studies: every report is written and can be read back where the list says."""

import time
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from offerlift.plans import campaign_jobs
from offerlift.plans import report_jobs as J
from offerlift.plans.context import Campaign, shared_table
from offerlift.sources import load_parquet


@pytest.mark.parametrize("study, jobs", [(J.eda_report, J.EXPLORATION), (J.effect_policy_report, J.EFFECTS_AND_POLICY)])
def test_a_study_writes_all_its_reports(spark, small_dir, study, jobs):
    listed = {r["report"]: r for r in study(spark, small_dir).collect()}
    assert list(listed) == [job.__name__ for job in jobs]
    for report in listed.values():
        assert load_parquet(spark, report["path"]).count() == report["n_rows"] > 0, report["report"]
    if "offer_funnel" in listed:
        funnel = load_parquet(spark, listed["offer_funnel"]["path"])
        assert funnel.exceptAll(campaign_jobs.offer_funnel(spark, small_dir)).count() == 0


def test_reports_of_a_study_run_side_by_side(spark, small_dir):
    both_began = Barrier(2, timeout=30)

    def report(name):
        def job(spark, data_dir):
            both_began.wait()
            return spark.range(3)

        job.__name__ = name
        return job

    listed = J.run_study(spark, small_dir, "side_by_side", (report("first"), report("second"))).collect()
    assert [(r["report"], r["n_rows"]) for r in listed] == [("first", 3), ("second", 3)]


def test_reports_that_need_a_table_at_the_same_time_share_it(spark, small_dir):
    built = []

    class Counted(Campaign):
        @shared_table
        def table(self):
            time.sleep(0.2)
            built.append(1)
            return object()

    campaign = Counted(spark, small_dir)
    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(lambda _: campaign.table, range(4)))
    assert len(built) == 1 and len({id(table) for table in found}) == 1
