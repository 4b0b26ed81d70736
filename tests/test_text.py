"""Scalar rules of the cleaning jobs, one case per edge."""

import math

import pytest
from pyspark.sql import functions as F

from vitrine.functions import text as T
from vitrine.operators import feedback as FB


def _eval(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_decimal(spark):
    got = _eval(spark, T.parse_decimal, ["£51.77", "51,77", "-3.5", "1.2.3", "", None, "Â£12.50", ".5"])
    assert got == [51.77, 5177.0, 3.5, None, None, None, 12.5, 0.5]


def test_parse_integer(spark):
    got = _eval(spark, T.parse_integer, ["136 000 km", "2 800 000", "1.5", "0",
                                         "Prix sur demande", "2,5 M", "99999999999999999999", None])
    assert got == [136000, 2800000, 15, 0, None, 25, None, None]


def test_strip_and_squish(spark):
    assert _eval(spark, T.strip, ["\t a  b \n", " x\x1c"]) == ["a  b", "x"]
    assert _eval(spark, T.squish, [" a\n\t b c ", " "]) == ["a b c", ""]


def test_blank_to_null(spark):
    assert _eval(spark, T.blank_to_null, ["nan", "NaN", "", "x"]) == [None, "NaN", None, "x"]


def test_stock(spark):
    got = _eval(spark, T.stock_flag, ["In stock (22 available)", "Not in stock", "Out of stock", None,
                                      " IN STOCK "])
    assert got == [True, True, False, False, True]


def test_rating(spark):
    assert _eval(spark, T.rating_token, ["star-rating Three", "Five One", "star-rating three"]) == \
        ["Three", "Five", ""]
    assert _eval(spark, T.rating_value, ["Three", "star-rating Three", "one"]) == [3, None, None]


@pytest.mark.parametrize("title,expected", [
    ("2011 Citroen C3", (2011, "Citroen", "C3")),
    ("Citroen C3", (None, "Citroen", "C3")),
    ("2009 Land Rover Range Rover Sport", (2009, "Land Rover", "Range Rover Sport")),
    (" 2015  LAND   ROVER ", (2015, "Land Rover", None)),
    ("Land Rovers X", (None, "Land Rover", "s X")),
    ("Peugeot 2008", (None, "Peugeot", "2008")),
    ("2008", (2008, "", None)),
    ("2011-Kia Rio", (2011, "-Kia", "Rio")),
    ("20110 Kia", (None, "20110", "Kia")),
    ("1899 Benz Velo", (None, "1899", "Benz Velo")),
    ("2011é Kia", (None, "2011é", "Kia")),
    ("Mercedes-Benz  C 200", (None, "Mercedes-Benz", "C 200")),
    (" ", (None, None, None)),
    (None, (None, None, None)),
])
def test_split_title(spark, title, expected):
    r = _eval(spark, T.split_title, [title])[0]
    assert (r["year"], r["brand"], r["model"]) == expected


def test_fuel(spark):
    got = _eval(spark, T.fuel_type, ["N/A (Diesel)", "() ( Essence ) (GPL)", "( )", "Diesel", None])
    assert got == ["Diesel", "Essence", "", None, None]


def test_gearbox(spark):
    got = _eval(spark, T.gearbox_label, [" AUTOMATIQUE ", "CVT", None, "semi-automatique", "manuelle\t"])
    assert got == ["Automatique", "Non renseignée", "Non renseignée", "Semi-automatique", "Manuelle"]


def test_whole_number(spark):
    got = _eval(spark, T.whole_number, ["2011.0", "2011", "2011.5", "", " 7", "12.00", None])
    assert got == [2011, 2011, None, None, None, None, None]


def test_satisfaction(spark):
    cases = {"9": "Excellent", "8.9": "Très bon", "5": "Bon", "3": "Passable", "": "Médiocre",
             "NaN": "Médiocre", " 9 ": "Excellent", "1e1": "Excellent", "11": "Excellent",
             "-1": "Médiocre", "neuf": "Médiocre", None: "Médiocre", "7.": "Très bon"}
    keys = list(cases)
    assert _eval(spark, FB.satisfaction, keys) == [cases[k] for k in keys]


def test_js_number(spark):
    got = _eval(spark, FB.js_number, [" 9 ", "", None, "1e1", "+.5", "abc", "1,5"])
    assert got[:5] == [9.0, 0.0, 0.0, 10.0, 0.5]
    assert got[5] is None and got[6] is None
    assert not any(isinstance(x, float) and math.isnan(x) for x in got)


def test_coerce_numeric(spark):
    got = _eval(spark, T.coerce_numeric, ["2011.0", " 7 ", "1e3", "NaN", "1d", "12 km", "", None, "-.5"])
    assert got == [2011.0, 7.0, 1000.0, None, None, None, None, None, -0.5]


def test_js_number_reads_infinity_and_other_bases(spark):
    got = _eval(spark, FB.js_number, ["Infinity", "-Infinity", "infinity", "inf", "0xA", "0B1001", "0o17", "-0x1", "0x", "0b2"])
    assert got == [math.inf, -math.inf, None, None, 10.0, 9.0, 15.0, None, None, None]
