"""Store loads, stream restarts, export parsing, id stamping and the salted join."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import feedback as FB
from vitrine.operators.skew import HOT_KEY_LIMIT, lookup_join
from vitrine.sources import exports as E
from vitrine.sources import tables
from vitrine.streaming import feedback as STREAM

NOW = dt.datetime(2026, 6, 1, 12, 0, 0)


def test_stream_restart_equals_batch(spark, data_root, scratch):
    src = spark.read.parquet(f"{data_root}/odd/feedback_responses.parquet")
    inbox = scratch + "/inbox"
    rows = src.orderBy(F.rand(7))
    parts = rows.randomSplit([0.5, 0.5], seed=3)
    parts[0].write.mode("overwrite").parquet(inbox + "/batch=0")
    sink, ckpt = scratch + "/out", scratch + "/ckpt"
    schema = src.schema
    STREAM.run_until_caught_up(STREAM.scored(STREAM.response_stream(spark, inbox + "/*", schema)),
                               sink, ckpt)
    # Second arrival: the other half plus re-deliveries of rows already seen.
    parts[1].unionByName(parts[0].limit(50)).write.mode("overwrite").parquet(inbox + "/batch=1")
    STREAM.run_until_caught_up(STREAM.scored(STREAM.response_stream(spark, inbox + "/*", schema)),
                               sink, ckpt)
    out = spark.read.parquet(sink)
    batch = FB.score(FB.dedupe_responses(src))
    assert out.count() == out.select("response_id").distinct().count()
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))


def test_export_parsing(spark):
    # Made-up export files: BOM + CRLF + quoted newline, JSON array and lines,
    # a corrupt file, a note and a file in a sub-folder.
    csv_bytes = ("\ufefftitre,prix,region\r\n\"A, \"\"q\"\"\",N/A,\r\n\r\n\"multi\nline\",,Dakar\r\n"
                 "short\r\n").encode()
    json_array = json.dumps([{"a": "x", "n": 1.50, "b": True, "z": None}]).encode()
    json_lines = b'{"a": "y", "n": 2}\n\n{"a": "z", "n": 3e2}\n'
    clean_csv = "\ufeffmarque,annee,prix,page\r\nKia,2011.0,2800000.0,1\r\n,,x,2\r\n".encode()
    files = spark.createDataFrame([
        ("file:/data/exports/a.CSV", csv_bytes), ("file:/data/exports/b.json", json_array),
        ("file:/data/exports/c.JSON", json_lines), ("file:/data/exports/d.csv", b"x,y\n1,\xff\xfe"),
        ("file:/data/exports/e.txt", b"note"), ("file:/data/exports/archive/f.csv", b"k\nv\n"),
        ("file:/data/clean/g.csv", clean_csv),
    ], "path string, content binary")
    p = E.parsed(files, "file:/data/exports", (".csv", ".json"))
    inv = {r.name: (r.rows, r.columns, r.error is None) for r in E.inventory(p).collect()}
    assert inv == {"a.CSV": (3, 3, True), "b.json": (1, 4, True), "c.JSON": (2, 2, True),
                   "d.csv": (None, None, False)}
    cells = {(r.path.rsplit("/", 1)[1], r.record, r.field): r.value for r in E.cells(p).collect()}
    assert cells[("a.CSV", 1, "titre")] == 'A, "q"'
    assert cells[("a.CSV", 1, "prix")] == "N/A"
    assert cells[("a.CSV", 1, "region")] == ""
    assert cells[("a.CSV", 2, "titre")] == "multi\nline"
    assert cells[("a.CSV", 3, "region")] == ""
    assert cells[("b.json", 1, "n")] == "1.5" and cells[("b.json", 1, "b")] == "true"
    assert cells[("b.json", 1, "z")] is None
    assert cells[("c.JSON", 2, "n")] == "3e2"

    from vitrine.functions.text import whole_number
    c = E.parsed(files, "file:/data/clean", (".csv",)).where("record > 0")
    typed = c.select("record", F.nullif(E.field_value("marque"), F.lit("")).alias("brand"),
                     whole_number(F.nullif(E.field_value("annee"), F.lit(""))).alias("year"),
                     whole_number(E.field_value("prix")).alias("price")).orderBy("record").collect()
    assert [tuple(r) for r in typed] == [(1, "Kia", 2011, 2800000), (2, None, None, None)]


def test_lookup_join_salts_a_hot_key(spark):
    # One key holds most rows, so it is above the hot threshold and salted.
    big = spark.createDataFrame([("hot" if i % 10 else f"k{i}", None, i) for i in range(5000)],
                                "a string, b long, o long")
    small = big.groupBy("a", "b").agg(F.min("o").alias("first"), F.count(F.lit(1)).alias("n"))
    assert small.where(F.col("n") * HOT_KEY_LIMIT > 5000).count() >= 1
    got = lookup_join(big, small, ["a", "b"], weight="n", salt_cols=["o"], rows_per_salt=500)
    assert got.count() == 5000
    firsts = {r.a: r.first for r in got.select("a", "first").distinct().collect()}
    assert firsts["hot"] == 1 and firsts["k0"] == 0


def test_streams_read_a_table_of_several_files(spark, data_root, scratch):
    from vitrine.plans import feedback

    table = spark.read.parquet(f"{data_root}/sf0.001/feedback_responses.parquet")
    table.repartition(3).write.parquet(f"{scratch}/feedback_responses.parquet")
    for folder in (scratch, f"{data_root}/sf0.001"):
        streamed = feedback.score_responses_stream(spark, folder).collect()
        assert sorted(map(str, streamed)) == sorted(map(str, feedback.score_responses(spark, folder).collect()))


def test_a_long_cell_keeps_its_file():
    from vitrine.sources.exports import _csv_records

    header, rows = _csv_records("a,b\n1," + "x" * 300_000 + "\n")
    assert header == ["a", "b"] and len(rows[0][1]) == 300_000


def test_records_end_only_at_line_feeds():
    from vitrine.sources.exports import _csv_records

    assert _csv_records('a,b\r\n1\r2,"x\ry"\r\n3,4\n') == (["a", "b"], [["1\r2", "x\ry"], ["3", "4"]])


def test_json_exports_are_an_array_or_lines_of_objects():
    # Made-up files: one object over several lines and NaN are not accepted.
    import pytest

    from vitrine.sources.exports import parse_file

    for bad in (b'{\n"a": 1\n}', b'[{"a": NaN}]', b'[1]', b""):
        with pytest.raises(ValueError):
            parse_file("x.json", bad)
    assert parse_file("x.json", b'{"a": {"n": 5.0, "t": ["5", null, true]}}')[1] == [[("a", '{"n":5.0,"t":["5",null,true]}')]]


ROWS = "crawl_id long, page long, position long, title string"
ORDER = ["crawl_id", "page", "position"]


def test_exported_ads_are_cleaned_file_by_file(spark):
    # Made-up exports with other fields, a JSON null, a repeated ad and broken files.
    from vitrine.plans.exports import clean_exported_ads

    head = "titre_annonce,prix,kilometrage,page\r\n"
    rows = "2015 Kia Rio,3 000 000,90 km,2\r\n2015 Kia Rio,3000000 F,90,3\r\n1900 Old Car,1,1,x\r\n1800 BMW,5,,\r\n"
    ads = json.dumps([{"titre_annonce": "2015 Kia Rio", "prix": "3000000", "kilometrage": "90", "region": None},
                      {"titre_annonce": None}, {"title": "a book"}])
    files = spark.createDataFrame([
        ("file:/data/exports/a.csv", (head + rows).encode()), ("file:/data/exports/b.json", ads.encode()),
        ("file:/data/exports/c.csv", b"title,price\nA book,3\n"), ("file:/data/exports/d.csv", b"x,y\n1,\xff\xfe"),
        ("file:/data/exports/deep.json", b"[" * 200_000)], "path string, content binary")
    parsed = E.parsed(files, "file:/data/exports", (".csv", ".json"))
    got = sorted(tuple(r) for r in clean_exported_ads(parsed).select("path", "record", "brand", "year", "price", "region", "page")
                 .collect() if r.brand != "1800")
    assert got[:1] == [("file:/data/exports/a.csv", 1, "Kia", 2015, 3000000, None, 2)]
    assert ("file:/data/exports/b.json", 1, "Kia", 2015, 3000000, None, None) in got
    assert ("file:/data/exports/b.json", 2, None, None, None, None, None) in got and len(got) == 3
    assert {r.path[-9:] for r in E.unreadable(parsed).collect()} == {"rts/d.csv", "deep.json"}
