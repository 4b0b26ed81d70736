"""Stored-page extraction: known rows rendered as HTML must come back out.

All page content below is made up for the tests.
"""

import datetime as dt
import html as htmlmod

from vitrine.operators import crawl as X

T0 = dt.datetime(2026, 1, 1)


def _squish(s):
    return " ".join(s.split())


def ad_card(title, fields, with_title_attr=True, missing=()):
    h4_attr = f' title="{htmlmod.escape(title)}"' if with_title_attr else ""
    parts = [f'<div class="ad-specification extra">',
             f'<a href="/x"><h4{h4_attr}>{htmlmod.escape(title)}</h4></a>']
    tpl = {
        "region": '<div class="location">{}</div>',
        "price": '<div class="ad-vehicle-price"><span class="price">{}</span></div>',
        "mileage": '<div class="ad-vehicle-mileage"><span class="value">{}</span></div>',
        "gearbox": '<div class="transmission"><i class="ic"></i><span>{}</span></div>',
        "fuel": '<div class="engine-capacity">{}</div>',
        "posted": '<div class="ad-post-date"><span>{}</span><br></div>',
    }
    for k, t in tpl.items():
        if k not in missing:
            parts.append(t.format(htmlmod.escape(fields[k])))
    parts.append("</div>")
    return "\n".join(parts)


def page(body, cut=False):
    doc = ("<!DOCTYPE html><html><head><script>var t = \"</p><b>\";</script>"
           "<style>p{}</style></head><body><header><br></header><b>unclosed\n" + body)
    return doc if cut else doc + "</body></html>"


def _frames(spark, pages_rows, requests_rows):
    pages = spark.createDataFrame(
        pages_rows, "page_id long, crawl_id long, url string, kind string, page_no long, "
                    "fetched_at timestamp, status long, html string")
    reqs = spark.createDataFrame(
        requests_rows, "crawl_id long, source string, url_template string, pages_requested long, "
                       "with_details boolean, requested_at timestamp")
    return pages, reqs


def test_vehicle_cards_round_trip(spark):
    rows = [
        ("2015 Kia &amp; Rio", {"region": "Thiès", "price": "3 100 000 FCFA",
                                "mileage": " 88 000\tkm ", "gearbox": "Manuelle",
                                "fuel": "N/A (Diesel)", "posted": "Publié il y a 2 ans"}, True, ()),
        ("Peugeot  208", {"region": "", "price": "0", "mileage": "", "gearbox": " AUTOMATIQUE ",
                          "fuel": "", "posted": "x"}, False, ("fuel", "region")),
        ("2001 BMW <X5>", {"region": "Dakar", "price": "1", "mileage": "2", "gearbox": "g",
                           "fuel": "f", "posted": "p"}, True, ()),
    ]
    html = page("\n".join(ad_card(t, f, a, m) for t, f, a, m in rows), cut=True)
    pages, reqs = _frames(
        spark,
        [(1, 7, "https://ads.example/p?page=1", "list", 1, T0, 200, html),
         (1, 7, "https://ads.example/p?page=1", "list", 1, T0, 200, html),  # re-stored copy
         (2, 7, "https://ads.example/p?page=2", "list", 2, T0, 200, None)],
        [(7, "vehicules", "https://ads.example/p?page={}", 2, False, T0)])
    got = sorted(X.vehicle_cards(pages, reqs).collect())
    expected = []
    for i, (t, f, attr, missing) in enumerate(rows, 1):
        vals = {k: ("" if k in missing else _squish(v)) for k, v in f.items()}
        title = t if attr else _squish(t)
        expected.append((7, 1, i, title, vals["region"], vals["price"], vals["mileage"],
                         vals["gearbox"], vals["fuel"], vals["posted"]))
    assert [tuple(r) for r in got] == sorted(expected)


def book_card(title, href, price, avail, star_classes):
    link = f'<h3><a href="{href}" title="{htmlmod.escape(title)}">x</a></h3>' if href is not None \
        else "<h3>no link</h3>"
    return (f'<li><article class="product_pod"><p class="{star_classes}"></p>{link}'
            f'<div><p class="price_color">{price}</p>'
            f'<p class="instock availability"><i></i>\n   {avail}\n</p></div></article></li>')


def detail(category, description, rows, between=""):
    trs = "".join(f"<tr><th>{k}</th><td>{v}</td></tr>" for k, v in rows)
    return ('<ul class="breadcrumb"><li><a>Home</a></li><li><a>Books</a></li>'
            f'<li><a> {category} </a></li><li class="active">t</li></ul>'
            f'<div id="product_description"><h2>D</h2></div>{between}<p>{description}</p>'
            f'<table class="table table-striped">{trs}</table>')


def test_book_cards_links_and_details(spark):
    cards = [book_card("A & B", "item-1/index.html", "£1.00", "In stock", "star-rating Three"),
             book_card("C", None, "£2.00", "Out of stock", "star-rating three"),
             book_card("D", "../x/item-2/index.html", "£3.00", "In stock", "Five star-rating One")]
    list_html = page("<ol>" + "".join(cards) + "</ol>")
    d1 = page(detail("Travel", "Line one.\n  Two.", [("Tax", "£1"), ("", "skip"),
                                                      ("Number of reviews", "3"), ("Tax", "£2")],
                     between="<div>ad</div>"))
    d2 = page("<p>no table here</p>")
    base = "https://books.example/catalogue/"
    pages, reqs = _frames(
        spark,
        [(1, 3, base + "page-1.html", "list", 1, T0, 200, list_html),
         (2, 3, base + "item-1/index.html", "detail", None, T0, 200, d1),
         (3, 3, "https://books.example/x/item-2/index.html", "detail", None, T0, 200, d2)],
        [(3, "livres", base + "page-{}.html", 1, True, T0)])
    got = sorted(tuple(r) for r in X.book_cards(pages, reqs).collect())
    assert got == [
        (3, 1, 1, "A & B", "£1.00", "In stock", "Three", base + "item-1/index.html", 3),
        (3, 1, 2, "", "£2.00", "Out of stock", "", "", 3),
        (3, 1, 3, "D", "£3.00", "In stock", "Five", "https://books.example/x/item-2/index.html", 3),
    ]
    det = X.book_details(pages, reqs).collect()
    assert len(det) == 1
    r = det[0]
    assert r["attributes"] == {"Tax": "£2", "Number of reviews": "3"}
    assert (r["review_count"], r["tax"], r["category"], r["description"]) == \
        ("3", "£2", "Travel", "Line one. Two.")
    collected = sorted(tuple(x) for x in X.collect_books(pages, reqs).collect())
    assert collected[0][7:11] == ("3", "Line one. Two.", "Travel", "£2")
    assert collected[1][7:11] == (None, None, None, None)


def test_frontier_and_stop_rule(spark):
    def ads(n):
        return page("".join(ad_card(f"T{i}", dict.fromkeys(
            ["region", "price", "mileage", "gearbox", "fuel", "posted"], "v")) for i in range(n)))

    tpl = "https://ads.example/p?page={}"
    pages, reqs = _frames(
        spark,
        [(i, 1, tpl.format(i), "list", i, T0, 200, ads(n)) for i, n in [(1, 20), (2, 20), (3, 0), (4, 20)]]
        + [(10, 2, "https://ads.example/r?page=3", "list", 3, T0, 200, ads(5))],
        [(1, "vehicules", tpl, 4, False, T0),
         (2, "vehicules", "https://ads.example/r?page=[3-5]", 3, False, T0)])
    front = sorted(tuple(r) for r in X.frontier(reqs).select("crawl_id", "page").collect())
    assert front == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (2, 5)]
    assert X.collect_vehicles(pages, reqs).where("crawl_id = 1").count() == 40
    kept = sorted((r["crawl_id"], r["page"], r["cards"]) for r in
                  X.kept_pages(reqs, {"vehicules": X.parsed_list_pages(pages, reqs, "vehicules")}).collect())
    assert kept == [(1, 1, 20), (1, 2, 20), (2, 3, 5)]


def test_linked_fields_of_a_page_that_was_not_stored_are_null(spark):
    import json

    from vitrine.operators.spec import extract_by_spec

    site = "https://books.example/"
    spec = {"_id": "s", "startUrl": [site + "list"], "selectors": [
        {"id": "card", "type": "SelectorElement", "parentSelectors": ["_root"], "selector": "article", "multiple": True},
        {"id": "link", "type": "SelectorLink", "parentSelectors": ["card"], "selector": "a", "multiple": False},
        {"id": "kind", "type": "SelectorText", "parentSelectors": ["link"], "selector": "b", "multiple": False}]}
    cards = '<article><a href="one">1</a></article><article><a href="two">2</a></article>'
    pages = spark.createDataFrame([(1, 1, site + "list", cards), (2, 1, site + "one", "<b>Travel</b>")],
                                  "page_id long, crawl_id long, url string, html string")
    specs = spark.createDataFrame([("s", json.dumps(spec))], "spec_id string, spec string")
    rows = extract_by_spec(specs, pages).where("field = 'kind'").select("record", "item", "value").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, "Travel"), (2, 1, None)]


def test_specs_follow_links_of_links_and_nested_elements(spark):
    # A made-up shop: cards with offers inside, a detail page, its reviews page, and a missing page.
    from vitrine.operators.spec import extract_by_spec, walk_specs, write_raw_exports

    import json

    site = "https://shop.example/"

    def sel(name, kind, parent, css, several=False, **more):
        return {"id": name, "type": f"Selector{kind}", "parentSelectors": [parent], "selector": css, "multiple": several, **more}

    spec = {"_id": "s", "startUrl": [site + "p[1-2]"], "selectors": [
        sel("card", "Element", "_root", "article", True), sel("offer", "Element", "card", "li", True),
        sel("price", "Text", "offer", "b"), sel("colour", "ElementAttribute", "card", "i", extractAttribute="class"),
        sel("detail", "Link", "card", "a"), sel("about", "Text", "detail", "p"), sel("more", "Link", "detail", "a", True),
        sel("review", "Text", "more", "q", True)]}
    lists = [(1, 1, site + "p1", '<article><i class="red x"></i><li><b>1</b></li><li></li><li><b>3</b></li><a href="d1">d</a></article>'
                                 '<article><a href="gone">g</a></article><article></article>'),
             (1, 1, site + "p1", None), (9, 1, site + "p3", "<article></article>")]
    linked = [(2, 1, site + "d1", '<p>A &amp; B</p><a href="r1">1</a><a href="r2">2</a>'),
              (3, 1, site + "r1", "<q>good</q><q>bad</q>"), (4, 1, site + "r2", "<q>fine</q>"), (5, 2, site + "gone", "<p>other crawl</p>")]
    schema = "page_id long, crawl_id long, url string, html string"
    specs = spark.createDataFrame([("s", json.dumps(spec))], "spec_id string, spec string")
    rows = walk_specs(specs, spark.createDataFrame(lists + lists[:1], schema), spark.createDataFrame(linked, schema))
    got = {}
    for r in rows.orderBy("position", "field", "item").collect():
        assert (r.spec_id, r.crawl_id, r.url) == ("s", 1, site + "p1")
        got.setdefault((r.position, r.field), []).append((r["item"], r.value))
    assert got == {
        (1, "price"): [(1, "1"), (2, ""), (3, "3")], (1, "colour"): [(1, "red x")], (1, "detail"): [(1, site + "d1")],
        (1, "about"): [(1, "A & B")], (1, "more"): [(1, site + "r1"), (2, site + "r2")],
        (1, "review"): [(1, "good"), (2, "bad"), (3, "fine")],
        (2, "price"): [(1, "")], (2, "colour"): [(1, "")], (2, "detail"): [(1, site + "gone")], (2, "about"): [(1, None)],
        (2, "more"): [(1, None)], (2, "review"): [(1, None)],
        (3, "price"): [(1, "")], (3, "colour"): [(1, "")], (3, "detail"): [(1, "")], (3, "about"): [(1, None)],
        (3, "more"): [(1, None)], (3, "review"): [(1, None)]}

    import tempfile
    (folder,) = write_raw_exports(specs, rows, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out")
    first = spark.read.json(folder).where("position = 1").first()
    assert first.review == ["good", "bad", "fine"] and first.about == "A & B"

    # "Next page" links that lead round in a circle are followed once each.
    spec = {"startUrl": [site + "a"], "selectors": [sel("next", "Link", "_root", "a"), sel("name", "Text", "next", "b")]}
    spec["selectors"][0]["parentSelectors"] = ["_root", "next"]
    ring = [(k, 1, site + x, f'<b>{x}</b><a href="{y}">n</a>') for k, (x, y) in enumerate(("ab", "bc", "ca"))]
    specs = spark.createDataFrame([("s", json.dumps(spec))], "spec_id string, spec string")
    names = extract_by_spec(specs, spark.createDataFrame(ring, schema)).where("field = 'name'").orderBy("item").collect()
    assert [r.value for r in names] == ["b", "c", "a"]


def test_field_health_counts_filled_and_readable_cards(spark):
    from vitrine.functions.text import GEARBOX_UNKNOWN
    from vitrine.operators import clean, crawl
    from pyspark.sql import functions as F

    cards = [(1, 1, 1, "2015 Kia", "Dakar", "0", " ", "vélo", "x", "hier"), (1, 1, 2, " ", None, "5 F", "9 km", "manuelle", "(Gaz)", "")]
    raw = spark.createDataFrame(cards, "crawl_id long, page long, position long, " + ", ".join(f"{c} string" for c in crawl.AD_FIELDS))
    typed = clean.with_typed(raw, clean.parsed_vehicles, crawl.AD_FIELDS)
    typed = typed.withColumn("typed", F.col("typed").withField("gearbox", F.nullif(F.col("typed.gearbox"), F.lit(GEARBOX_UNKNOWN))))
    requests = spark.createDataFrame([(1, "vehicules"), (2, "vehicules")], "crawl_id long, source string")
    got = {(r.crawl_id, r.field): (r.cards, r.filled, r.readable) for r in crawl.field_health(requests, typed, crawl.AD_FIELDS).collect()}
    assert got == {(2, f): (0, 0, 0) for f in crawl.AD_FIELDS} | {
        (1, "title"): (2, 1, 1), (1, "region"): (2, 1, 1), (1, "price"): (2, 2, 1), (1, "mileage"): (2, 1, 1),
        (1, "gearbox"): (2, 2, 1), (1, "fuel"): (2, 2, 1), (1, "posted"): (2, 1, 1)}

def test_detail_pages_are_read_few_at_once():
    import pyarrow as pa
    body = '<table class="table table-striped"><tr><th>UPC</th><td>made up</td></tr></table>'
    n = 2 * X.PAGES_AT_ONCE + 1
    found = list(X.parse_detail_batches([pa.record_batch(
        {"page_id": range(n), "crawl_id": [1] * n, "page_no": [1] * n, "url": ["https://books.example/b"] * n, "html": [page(body)] * n})]))
    assert [b.num_rows for b in found] == [X.PAGES_AT_ONCE, X.PAGES_AT_ONCE, 1]
    assert [i for b in found for i in b["page_id"].to_pylist()] == list(range(n))


def parsed_sizes(source, body):
    """Rows of each batch that a batch of many list pages gives; each page has one card."""
    import pyarrow as pa
    n = 2 * X.PAGES_AT_ONCE + 1
    found = list(X.parse_list_batches([pa.record_batch(
        {"page_id": range(n), "crawl_id": [1] * n, "page_no": [1] * n, "url": ["https://shop.example/p"] * n, "html": [page(body)] * n})], source))
    assert [i for b in found for i in b["page_id"].to_pylist()] == list(range(n))
    assert {len(cards) for b in found for cards in b["cards"].to_pylist()} == {1}
    return [b.num_rows for b in found]


def test_ad_pages_are_read_few_at_once():
    fields = dict.fromkeys(("region", "price", "mileage", "gearbox", "fuel", "posted"), "x")
    assert parsed_sizes(X.VEHICLES, ad_card("2015 Kia", fields)) == [X.PAGES_AT_ONCE, X.PAGES_AT_ONCE, 1]


def test_book_pages_are_read_few_at_once():
    assert parsed_sizes(X.BOOKS, '<article class="product_pod"><h3><a href="b" title="B">B</a></h3></article>') == [
        X.PAGES_AT_ONCE, X.PAGES_AT_ONCE, 1]


def test_refetch_plan_sees_all_pages_of_a_large_batch(spark):
    n = 2 * X.PAGES_AT_ONCE + 2
    card = '<article class="product_pod"><h3><a href="b{}" title="B">B</a></h3></article>'
    url = "https://books.example/p{}"
    pages, reqs = _frames(
        spark, [(k, 1, url.format(k), "list", k, T0, 200, page(card.format(k))) for k in range(1, n) if k != n - 2],
        [(1, "livres", url, n - 1, True, T0)])
    got = X.refetch_plan(pages.coalesce(1), reqs).groupBy("kind", "reason").count().collect()
    assert {(r["kind"], r["reason"], r["count"]) for r in got} == {("list", "missing", 1), ("detail", "missing", n - 2)}


def test_page_bodies_go_to_python_in_small_batches(spark):
    import pyarrow as pa

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": pa.array([batch.nbytes], pa.int64())})
    bodies = spark.range(0, 1500, 1, 1).selectExpr("repeat('0123456789', 1000) as html")
    got = [r["bytes"] for r in X.parsed_once(bodies.mapInArrow(sizes, "bytes long")).collect()]
    assert sum(got) > 15_000_000 and max(got) < 5_000_000
