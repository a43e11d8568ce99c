"""Reports compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from reviewlens.plans import gold, monitoring, products, requests, reviews

from compare import assert_same_rows, duck

CASES = [
    (monitoring.inference_metrics, monitoring.INFERENCE_METRICS_SQL),
    (monitoring.inference_error_summary, monitoring.INFERENCE_ERROR_SUMMARY_SQL),
    (monitoring.worker_throughput_hourly, monitoring.WORKER_THROUGHPUT_HOURLY_SQL),
    (monitoring.worker_model_status, monitoring.WORKER_MODEL_STATUS_SQL),
    (monitoring.failed_model_loads, monitoring.FAILED_MODEL_LOADS_SQL),
    (products.late_arrivals, products.LATE_ARRIVALS_SQL),
    (products.redelivered_reviews, products.REDELIVERED_REVIEWS_SQL),
    (products.orphan_product_reviews, products.ORPHAN_PRODUCT_REVIEWS_SQL),
    (products.hot_products_approx, products.HOT_PRODUCTS_SQL),
    (products.duplicate_upload_files, products.DUPLICATE_UPLOAD_FILES_SQL),
    (gold.clean_row_count, gold.CLEAN_ROW_COUNT_SQL),
    (reviews.drop_null_text, reviews.DROP_NULL_TEXT_SQL),
    (requests.request_dedup, requests.REQUEST_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_sql(spark, data_dir, job, sql, folder):
    import os

    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, root), duck(root), sql)
