"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

import pytest
from frames import spark_rows, sql_rows

from filingflow.plans import column_jobs, report_jobs

CASES = {
    "batch_filename_fields": (column_jobs.batch_filename_fields, column_jobs.BATCH_FILENAME_FIELDS_SQL),
    "client_filename_fields": (column_jobs.client_filename_fields, column_jobs.CLIENT_FILENAME_FIELDS_SQL),
    "emir_reporting_date": (column_jobs.emir_reporting_date, column_jobs.EMIR_REPORTING_DATE_SQL),
    "mifir_reporting_date": (column_jobs.mifir_reporting_date, column_jobs.MIFIR_REPORTING_DATE_SQL),
    "records_per_file": (report_jobs.records_per_file, report_jobs.RECORDS_PER_FILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    expected = sql_rows(folder, sql)
    got = spark_rows(job(spark, folder))
    assert got == expected
    assert sum(expected.values()) > 0
