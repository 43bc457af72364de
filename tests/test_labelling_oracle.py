"""Labelling and conflict jobs compared with their reference SQL in DuckDB, on generated and odd tables."""

from __future__ import annotations

import pytest

from catalogprep.plans import conflict_report as cr
from catalogprep.plans import labelling as lb

from conftest import assert_same, duck

CASES = [
    (lb.training_rows, lb.TRAINING_ROWS_SQL),
    (lb.duplicate_image_rows, lb.DUPLICATE_IMAGE_ROWS_SQL),
    (lb.labelled_catalog, lb.LABELLED_CATALOG_SQL),
    (lb.leaf_catalog_rows, lb.LEAF_CATALOG_ROWS_SQL),
    (lb.taxonomy_leaves, lb.TAXONOMY_LEAVES_SQL),
    (lb.taxonomy_leaves_substring, lb.TAXONOMY_LEAVES_SUBSTRING_SQL),
    (lb.leaf_categories, lb.LEAF_CATEGORIES_SQL),
    (lb.catalog_quarantine, lb.CATALOG_QUARANTINE_SQL),
    (lb.taxonomy_validation, lb.TAXONOMY_VALIDATION_SQL),
    (lb.category_balance, lb.CATEGORY_BALANCE_SQL),
    (lb.catalog_drop_counts, lb.CATALOG_DROP_COUNTS_SQL),
    (lb.taxonomy_rollup, lb.TAXONOMY_ROLLUP_SQL),
    (cr.label_conflict_matrix, cr.LABEL_CONFLICT_MATRIX_SQL),
    (cr.distinct_duplicate_images, cr.DISTINCT_DUPLICATE_IMAGES_SQL),
    (cr.category_conflicts, cr.CATEGORY_CONFLICTS_SQL),
    (cr.product_conflicts, cr.PRODUCT_CONFLICTS_SQL),
    (cr.conflict_labels, cr.CONFLICT_LABELS_SQL),
    (cr.conflict_pairs, cr.CONFLICT_PAIRS_SQL),
    (cr.conflict_vocabulary, cr.CONFLICT_VOCABULARY_SQL),
    (cr.first_conflicts, cr.FIRST_CONFLICTS_SQL),
    (cr.conflict_at_index, cr.CONFLICT_AT_INDEX_SQL),
    (cr.category_review_manifest, cr.CATEGORY_REVIEW_MANIFEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
