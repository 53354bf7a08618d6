"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

from starloom.plans import approx, bands, facts, staging
from tests.compare import duck


def test_distinct_reviewers_within_five_percent(spark, sf001):
    exact = dict(((y, m), n) for y, m, n in duck(sf001).execute(
        f"SELECT year(review_dt), month(review_dt), count(DISTINCT reviewer_id) FROM ({facts.REVIEW_FACT_SQL}) "
        "GROUP BY ALL").fetchall())
    got = {(r.review_year, r.review_month): r.approx_reviewers
           for r in approx.approx_distinct_reviewers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_products_per_category_band_within_five_percent(spark, sf001):
    exact = {(a, b): n for a, b, n in duck(sf001).execute(bands.CATEGORY_BANDS_SQL).fetchall()}
    got = {(r.product_category, r.price_bucket): r.approx_products
           for r in approx.approx_products_per_category_band(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_price_quantiles_within_rank_window(spark, sf001):
    rows = duck(sf001).execute(f"""
        WITH sp AS ({staging.STAGED_PRODUCTS_SQL}),
        lp AS (SELECT * FROM (SELECT sp.*, row_number() OVER (PARTITION BY asin ORDER BY odsaddtd DESC,
                brand DESC NULLS LAST, price DESC NULLS LAST, title DESC NULLS LAST) AS rn FROM sp)
               WHERE rn = 1 AND price IS NOT NULL AND categories IS NOT NULL AND trim(categories) <> '')
        SELECT categories, list(CAST(price AS DOUBLE) ORDER BY price) FROM lp GROUP BY 1""").fetchall()
    prices = {c: p for c, p in rows}
    got = approx.approx_price_quantiles_by_category(spark, sf001).collect()
    assert {r.category for r in got} == set(prices)
    for r in got:
        ps = prices[r.category]
        n = len(ps)
        assert r.products == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert v in ps
            lo = sum(1 for p in ps if p < v) + 1
            hi = sum(1 for p in ps if p <= v)
            # Some rank of the estimate lies within 0.01 n + 1 of q n.
            assert lo - (0.01 * n + 1) <= q * n <= hi + (0.01 * n + 1), (r.category, q, v)
