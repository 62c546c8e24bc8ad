"""Physical plan properties the design relies on at scale."""

from __future__ import annotations

from filingflow.plans import report_jobs, silver_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(report_jobs.files_with_failures(spark, small_dir))
    listing = [line for line in plan.splitlines() if "landing_files" in line and "ReadSchema" in line]
    assert listing and all("header_xml" not in line for line in listing)
    assert any("PushedFilters" in line and "regime" in line for line in listing)


def test_per_key_reductions_are_partial_before_the_shuffle(spark, small_dir):
    plan = _plan(report_jobs.trade_latest_state(spark, small_dir))
    assert "partial_max_by" in plan and "partial_count" in plan
    plan = _plan(report_jobs.records_per_file(spark, small_dir))
    assert "partial_count" in plan


def test_wide_tables_store_and_shuffle_no_rows(spark, small_dir):
    for job in (silver_jobs.emir_trade, silver_jobs.emir_trade_fx, silver_jobs.mifir_transaction):
        plan = _plan(job(spark, small_dir))
        assert "ExistingRDD" not in plan, job.__name__
        assert "Union" not in plan, job.__name__
        # Only the file listing is shuffled, to drop its repeated rows.
        assert plan.count("Exchange hashpartitioning") <= 1, job.__name__
