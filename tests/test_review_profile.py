"""Review, profiling and approximate jobs: reference SQL where it states the result, brute force otherwise."""

from __future__ import annotations

import math

import pytest

from catalogprep.operators import profile as pf
from catalogprep.plans import catalog_review as rv

from conftest import assert_same, duck

CASES = [
    (rv.products_of_shared, rv.PRODUCTS_OF_CONFLICTS_SQL),
    (rv.product_review_manifest, rv.PRODUCT_REVIEW_MANIFEST_SQL),
    (rv.review_sample, rv.REVIEW_SAMPLE_SQL),
    (rv.top_shared_images, rv.TOP_SHARED_IMAGES_SQL),
    (rv.product_image_reuse, rv.PRODUCT_IMAGE_REUSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _components_brute_force(rows, max_products):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_image = {}
    for product, image in rows:
        if product is None:
            continue
        parent.setdefault(product, product)
        if image is not None:
            by_image.setdefault(image, set()).add(product)
    for products in by_image.values():
        if 2 <= len(products) <= max_products:
            first, *rest = sorted(products)
            for p in rest:
                a, b = find(first), find(p)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    return {p: (min(ms), len(ms)) for ms in members.values() for p in ms}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_share_components_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [(r.product_hash, r.image_hash) for r in
            rv.catalog(spark, data_dir).select("product_hash", "image_hash").collect()]
    expected = _components_brute_force(rows, pf.MAX_SHARED_PRODUCTS)
    got = {r.product_hash: (r.component_id, r.component_size) for r in
           rv.image_share_components(spark, data_dir).collect()}
    assert got == expected


def test_share_components_on_a_chain(spark):
    # A chain p1-p2-p3-p4 through images a, b, c; p5 alone; image z is shared too widely to link anything.
    rows = [("p1", "a"), ("p2", "a"), ("p2", "b"), ("p3", "b"), ("p3", "c"), ("p4", "c"), ("p5", "e"),
            ("p5", "z"), ("p1", "z"), ("p4", "z")]
    df = spark.createDataFrame(rows, "product_hash string, image_hash string")
    got = {r.product_hash: (r.component_id, r.component_size) for r in pf.share_components(df, 2).collect()}
    assert got == {"p1": ("p1", 4), "p2": ("p1", 4), "p3": ("p1", 4), "p4": ("p1", 4), "p5": ("p5", 1)}


def test_approx_distinct_within_bounds(spark, sf_medium):
    got = {r.category: (r.n_rows, r.est_images) for r in rv.approx_distinct_images_by_category(spark, sf_medium).collect()}
    con = duck(sf_medium)
    exact = dict(con.execute(rv.LABELLED_CTES_SQL + """
        SELECT category, count(DISTINCT image_hash) FROM labelled GROUP BY category""").fetchall())
    rows = dict(con.execute(rv.LABELLED_CTES_SQL + "SELECT category, count(*) FROM labelled GROUP BY category").fetchall())
    assert set(got) == set(exact)
    for category, (n_rows, est) in got.items():
        assert n_rows == rows[category]
        bound = 0.03 if exact[category] >= 1000 else 0.10
        assert abs(est - exact[category]) <= bound * max(exact[category], 1)


def test_box_quantiles_within_rank_bounds(spark, sf_small):
    got = rv.approx_box_size_quantiles(spark, sf_small).collect()
    con = duck(sf_small)
    from catalogprep.plans import detection_set as ds
    values = {}
    for category, width, height in con.execute(ds.BOXES_CTES_SQL + """
            SELECT product_category, width, height FROM boxes WHERE width IS NOT NULL AND height IS NOT NULL""").fetchall():
        values.setdefault(category, ([], []))
        values[category][0].append(width)
        values[category][1].append(height)
    assert {r.product_category for r in got} == set(values)
    for r in got:
        widths, heights = (sorted(v) for v in values[r.product_category])
        n = len(widths)
        assert r.n_boxes == n
        for column, q, value in [(widths, 0.5, r.width_p50), (widths, 0.9, r.width_p90),
                                 (heights, 0.5, r.height_p50), (heights, 0.9, r.height_p90)]:
            ranks = [i + 1 for i, v in enumerate(column) if v == value]
            assert ranks, "returned value must come from the group"
            assert min(abs(rank - q * n) for rank in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters_find_the_placeholder(spark, sf_medium):
    got = {r.image_hash: r.est_rows for r in rv.heavy_hitter_images(spark, sf_medium).collect()}
    con = duck(sf_medium)
    counts = dict(con.execute("SELECT image_hash, count(*) FROM catalog_images WHERE image_hash IS NOT NULL "
                              "GROUP BY image_hash").fetchall())
    n = sum(counts.values())
    must = {h for h, c in counts.items() if c >= 0.005 * n}
    assert must and must <= set(got)
    for h, est in got.items():
        assert counts[h] >= 0.004 * n
        assert abs(est - counts[h]) <= math.ceil(0.001 * n)
