import os

import pytest

from tablelens.plans import catalog_jobs, retrieval_jobs, table_jobs
from tests.oracle_check import duck, same_rows

CASES = [
    (table_jobs.query_filter, table_jobs.QUERY_FILTER_SQL),
    (table_jobs.query_group_count, table_jobs.QUERY_GROUP_COUNT_SQL),
    (table_jobs.query_group_avg, table_jobs.QUERY_GROUP_AVG_SQL),
    (table_jobs.query_top_k, table_jobs.QUERY_TOP_K_SQL),
    (table_jobs.category_counts, table_jobs.CATEGORY_COUNTS_SQL),
    (table_jobs.target_distribution, table_jobs.TARGET_DISTRIBUTION_SQL),
    (table_jobs.target_rate_by_category, table_jobs.TARGET_RATE_BY_CATEGORY_SQL),
    (catalog_jobs.latest_stored_rows, catalog_jobs.LATEST_STORED_ROWS_SQL),
    (catalog_jobs.dataset_history, catalog_jobs.DATASET_HISTORY_SQL),
    (catalog_jobs.dataset_detail, catalog_jobs.DATASET_DETAIL_SQL),
    (catalog_jobs.page_rows, catalog_jobs.PAGE_ROWS_SQL),
    (catalog_jobs.orphan_stored_rows, catalog_jobs.ORPHAN_STORED_ROWS_SQL),
    (catalog_jobs.owner_activity, catalog_jobs.OWNER_ACTIVITY_SQL),
    (catalog_jobs.uploads_by_month, catalog_jobs.UPLOADS_BY_MONTH_SQL),
    (catalog_jobs.report_clock_skew, catalog_jobs.REPORT_CLOCK_SKEW_SQL),
    (catalog_jobs.customers_across_uploads, catalog_jobs.CUSTOMERS_ACROSS_UPLOADS_SQL),
    (catalog_jobs.registry_consistency, catalog_jobs.REGISTRY_CONSISTENCY_SQL),
    (retrieval_jobs.referenced_columns, retrieval_jobs.REFERENCED_COLUMNS_SQL),
    (retrieval_jobs.question_language_mix, retrieval_jobs.QUESTION_LANGUAGE_MIX_SQL),
    (table_jobs.duplicate_rows, table_jobs.DUPLICATE_ROWS_SQL),
    (table_jobs.column_overview, table_jobs.COLUMN_OVERVIEW_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    names, expected = duck(folder, sql)
    got = job(spark, folder).collect()
    ok, a, b = same_rows(got, names, expected)
    assert ok, (a, b)
