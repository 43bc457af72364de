"""Detection-set jobs compared with their reference SQL in DuckDB, on generated and odd tables."""

from __future__ import annotations

import pytest

from catalogprep.plans import detection_set as ds

from conftest import assert_same, duck

CASES = [
    (ds.detection_boxes, ds.DETECTION_BOXES_SQL),
    (ds.detection_set_rows, ds.BUILD_DETECTION_SET_SQL),
    (ds.crawl_parse_quarantine, ds.CRAWL_PARSE_QUARANTINE_SQL),
    (ds.crawl_quarantine_counts, ds.CRAWL_QUARANTINE_COUNTS_SQL),
    (ds.images_with_detections, ds.IMAGES_WITH_DETECTIONS_SQL),
    (ds.stored_boxes, ds.STORED_BOXES_SQL),
    (ds.box_agreement_split, ds.BOX_AGREEMENT_SPLIT_SQL),
    (ds.multi_box_products, ds.MULTI_BOX_PRODUCTS_SQL),
    (ds.rounded_boxes, ds.ROUNDED_BOXES_SQL),
    (ds.product_ids, ds.PRODUCT_IDS_SQL),
    (ds.detection_product_count, ds.DETECTION_PRODUCT_COUNT_SQL),
    (ds.orphan_images, ds.ORPHAN_IMAGES_SQL),
    (ds.prune_plan, ds.PRUNE_PLAN_SQL),
    (ds.crawl_fetch_plan, ds.CRAWL_FETCH_PLAN_SQL),
    (ds.crawl_latest_products, ds.CRAWL_LATEST_PRODUCTS_SQL),
    (ds.crawl_history_summary, ds.CRAWL_HISTORY_SUMMARY_SQL),
    (ds.crawl_category_detection_stats, ds.CRAWL_CATEGORY_DETECTION_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
