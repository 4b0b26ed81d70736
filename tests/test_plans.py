"""Physical plans: cleaning and dashboards stay in the JVM, filters and
projections reach the Parquet scan, keep-first dedupe trims before its
shuffle, and extraction never shuffles page bodies."""

import re

from vitrine.operators import crawl as X
from vitrine.plans import books, vehicles
from vitrine.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_reports_have_no_python_stage(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for df in (vehicles.clean_vehicles(spark, folder), vehicles.vehicle_kpis(spark, folder),
               vehicles.median_price_top_brands(spark, folder), books.box_stats(spark, folder),
               books.clean_books(spark, folder), vehicles.mileage_histogram(spark, folder)):
        plan = _plan(df)
        assert not any(n in plan for n in PYTHON_NODES), plan


def test_keep_first_trims_before_the_shuffle(spark, data_root):
    plan = _plan(vehicles.clean_vehicles(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pages = tables.listing_pages(spark, folder)
    src = X.pages_of(pages, tables.crawl_requests(spark, folder), "vehicules", "list")
    plan = src._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(kind), IsNotNull(html), EqualTo(kind,list)" in plan \
        or ("EqualTo(kind,list)" in plan and "IsNotNull(html)" in plan)
    kpis = _plan(vehicles.vehicle_kpis(spark, folder))
    assert "ReadSchema: struct<crawl_id:bigint,page:bigint,position:bigint,title:string,price:string,mileage:string>" in kpis


def test_parsed_pages_shuffle_without_html(spark, data_root):
    folder = f"{data_root}/sf0.001"
    parsed = X.parsed_list_pages(tables.listing_pages(spark, folder),
                                 tables.crawl_requests(spark, folder), "vehicules")
    plan = _plan(parsed)
    after_parse = plan.split("MapInArrow")[0]
    assert "html" not in after_parse


def test_exact_quantiles_never_gather_a_group(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for df in (vehicles.vehicle_kpis(spark, folder), vehicles.median_price_top_brands(spark, folder),
               vehicles.brand_year_prices(spark, folder), books.box_stats(spark, folder)):
        plan = _plan(df)
        assert "percentile(" not in plan and "median(" not in plan, plan
        # Values are ranked inside a bucket, never over a whole group.
        assert re.search(r"windowspecdefinition\([^()]*_b#\d+L?, _v#", plan), plan


def test_reports_show_what_their_charts_compute(spark, data_root):
    from vitrine.plans import books, store, vehicles

    folder = f"{data_root}/odd"

    def drawn(report, chart):
        return {(r.row, r.label, r.measure): r.value for r in report if r.chart == chart}

    report = vehicles.vehicle_report(spark, folder).collect()
    kpis = vehicles.vehicle_kpis(spark, folder).first().asDict()
    assert drawn(report, "kpis") == {(None, None, m): float(v) for m, v in kpis.items()}
    top = vehicles.median_price_top_brands(spark, folder).collect()
    assert drawn(report, "median_price_top_brands") == {
        (r["rank"], r.brand, m): float(r[m]) for r in top for m in ("ads", "median_price_m")}
    assert len(drawn(report, "price_by_year")) == 2 * vehicles.price_by_year(spark, folder).distinct().count()

    report = books.book_report(spark, folder).collect()
    box = books.box_stats(spark, folder).collect()
    assert drawn(report, "box_stats") == {(r.rating, None, m): float(r[m]) for r in box for m in r.asDict() if m != "rating"}
    assert drawn(report, "kpis")[None, None, "books"] == books.clean_books(spark, folder).count()

    rows = store.store_report(spark, folder).collect()
    sizes = {r.table_name: r.rows for r in rows if r.section == "table_rows"}
    assert sizes == {"books": books.clean_books(spark, folder).count(), "vehicles": vehicles.clean_vehicles(spark, folder).count(),
                     "run_log": spark.read.parquet(f"{folder}/run_log.parquet").count()}
    latest = [tuple(r)[3:] for r in rows if r.section == "recent_runs"]
    assert sorted(latest) == sorted(map(tuple, store.recent_runs(spark, folder).collect()))


def test_previews_and_csv_exports_keep_every_record(spark, data_root):
    from pyspark.sql import functions as F
    from vitrine.plans import exports, vehicles

    folder = f"{data_root}/sf0.001"
    both = exports.read_raw_csv(spark, folder).unionByName(exports.read_raw_json(spark, folder))
    expected = both.where(F.col("record") <= 200)
    assert sorted(map(repr, exports.preview_exports(spark, folder).collect())) == sorted(map(repr, expected.collect()))
    columns = exports.VEHICLE_EXPORT_COLUMNS
    clean = vehicles.clean_vehicles(spark, folder).select(*(F.col(c).cast("string") for c in columns))
    assert sorted(map(repr, exports.write_vehicles_csv(spark, folder).collect())) == sorted(map(repr, clean.collect()))
