"""Price history, refetch plans, crawl monitoring and the models learned from listings."""

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest

from vitrine.operators import clean as C
from vitrine.operators import crawl as X
from vitrine.operators import feedback as FB
from vitrine.operators.market import estimate_prices

DAY = [dt.datetime(2026, 1, d) for d in range(1, 9)]
PAGES = "page_id long, crawl_id long, url string, kind string, page_no long, fetched_at timestamp, status long, html string"
REQUESTS = "crawl_id long, source string, url_template string, pages_requested long, with_details boolean, requested_at timestamp"


def test_price_periods(spark):
    seen = [(1, 0, 10.0, True), (2, 1, 10.0, True), (3, 3, 12.0, True), (4, 2, 12.0, False), (5, 4, 10.0, True), (6, 5, None, True)]
    rows = [(crawl, 1, 1, "u", price, stock, DAY[day]) for crawl, day, price, stock in seen]
    rows += [(1, 1, 2, "u", 99.0, True, DAY[0]), (1, 1, 3, "", 1.0, True, DAY[0])]
    df = spark.createDataFrame(rows + rows[:2], "crawl_id long, page long, position long, url string, price double, in_stock boolean, requested_at timestamp")
    got = [tuple(r)[1:] for r in C.price_periods(df).orderBy("period").collect()]
    assert got == [(1, 10.0, True, DAY[0], DAY[1], 2, None), (2, 12.0, False, DAY[2], DAY[2], 1, 2.0),
                   (3, 12.0, True, DAY[3], DAY[3], 1, 0.0), (4, 10.0, True, DAY[4], DAY[4], 1, -2.0)]


def crawled(spark):
    """A made-up book crawl with a failed and a missing page, and its end on page 4."""
    site = "https://b.example/p{}"

    def cards(*links):
        return "".join(f'<article class="product_pod"><h3>{x and f"<a href={x}>t</a>"}</h3></article>' for x in links)

    pages = [(1, 1, site.format(1), "list", 1, DAY[0], 200, cards("/a", "/b", "")), (2, 1, site.format(2), "list", 2, DAY[0], 500, cards("/z")),
             (4, 1, site.format(4), "list", 4, DAY[1], 404, "<p>product_pod</p>"), (5, 1, site.format(5), "list", 5, DAY[1], 200, cards("/c")),
             (6, 1, "https://b.example/a", "detail", None, DAY[0], 404, "gone"), (7, 1, "https://b.example/b", "detail", None, DAY[0], 200, None),
             (8, 9, site.format(1), "list", 1, DAY[0], 200, cards("/q"))]
    requests = [(1, "livres", site, 6, True, DAY[0]), (2, "vehicules", "https://v.example/{}", 1, False, DAY[0])]
    return pages, spark.createDataFrame(requests, REQUESTS)


def test_refetch_plan_lists_what_a_crawl_lacks(spark):
    pages, requests = crawled(spark)
    got = sorted(tuple(r) for r in X.refetch_plan(spark.createDataFrame(pages + pages[:2], PAGES), requests).collect())
    assert got == [(1, "detail", "https://b.example/b", 1, "failed"), (1, "list", "https://b.example/p2", 2, "failed"),
                   (1, "list", "https://b.example/p3", 3, "missing"), (2, "list", "https://v.example/1", 1, "missing")]


def test_rating_drivers_equal_a_least_squares_fit(spark):
    draw, questions = random.Random(4), FB.UI_QUESTIONS + FB.FEATURE_QUESTIONS
    steps = [[draw.randint(1, 5) for _ in questions] for _ in range(80)]
    ratings = [min(10, max(0, x[0] + x[3] + draw.randint(-1, 1))) for x in steps]
    rows = [(f" {r} ", *(FB.LIKERT[k - 1] for k in x)) for r, x in zip(ratings, steps)] + [("11", *FB.LIKERT * 2), ("5", None, *FB.LIKERT * 2)[:11]]
    df = spark.createDataFrame(rows, "rating string, " + ", ".join(f"{q} string" for q in questions))
    got = {r.question: tuple(r)[1:] for r in FB.rating_drivers(df).collect()}
    x, y = np.array(steps, float), np.array(ratings, float)
    fit = np.linalg.lstsq(np.c_[np.ones(80), x], y, rcond=None)[0]
    for k, q in enumerate(questions):
        assert got[q] == pytest.approx((80, x[:, k].mean(), np.corrcoef(x[:, k], y)[0, 1], fit[k + 1]))
    few = {tuple(r)[1:] for r in FB.rating_drivers(df.limit(3)).collect()}
    assert {r[0] for r in few} == {3} and {r[3] for r in few} == {None}
    assert {tuple(r)[1:] for r in FB.rating_drivers(df.where("false")).collect()} == {(0, None, None, None)}


def test_estimates_ignore_the_own_price_and_find_factors(spark):
    draw = random.Random(6)
    brand, year = [draw.uniform(0.3, 4) for _ in range(12)], [draw.uniform(0.3, 3) for _ in range(12)]
    ads = []
    for k in range(2000):
        b, y = min(draw.randrange(12), draw.randrange(12)), draw.randrange(12)
        ads.append((1, 1, k, f"b{b}", 2000 + y, round(3_000_000 * brand[b] * year[y])))
    ads += [(1, 2, 1, "rare", None, None), (1, 2, 2, None, None, 5)]
    schema = "crawl_id long, page long, position long, brand string, year long, price long"

    def estimates(rows):
        return {(r.page, r.position): r.estimate for r in estimate_prices(spark.createDataFrame(rows, schema)).collect()}

    got = estimates(ads)
    priced = [(math.log(p), math.log(got[1, k])) for _, page, k, _, _, p in ads if page == 1]
    median = statistics.median(p for p, _ in priced)
    assert statistics.mean(abs(p - e) for p, e in priced) <= 0.5 * statistics.mean(abs(p - median) for p, _ in priced) + 0.01
    assert all(e > 0 and math.isfinite(e) for e in got.values()) and len(got) == len(ads)
    changed = estimates([*ads[:-1], (1, 2, 2, None, None, 10**12)])
    assert changed[2, 2] == got[2, 2] and changed[2, 1] != got[2, 1]
    assert estimates([(1, 1, 1, "a", 2000, 7)]) == {(1, 1): None}
