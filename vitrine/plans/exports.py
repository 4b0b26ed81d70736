"""Jobs over the folder of exported files and the CSV export of clean ads.

Each public function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import whole_number
from vitrine.operators import clean as C
from vitrine.session import checkpoint_root, new_work_dir
from vitrine.sinks import csv_export
from vitrine.sources import exports as E
from vitrine.sources import tables

log = logging.getLogger(__name__)

EXPORTS_FOLDER = "file:/data/exports"
CLEAN_FOLDER = "file:/data/clean"
PREVIEW_RECORDS = 200

# Column names of a cleaned ad export (as written) and their names here.
CLEAN_CSV_COLUMNS = [
    ("marque", "brand"), ("modele", "model"), ("annee", "year"), ("prix", "price"),
    ("kilometrage", "mileage"), ("boite_vitesses", "gearbox"), ("region", "region"),
    ("carburant", "fuel"), ("date_publication", "posted"), ("titre_annonce", "title"),
    ("page", "page"),
]
WHOLE_NUMBER_COLUMNS = {"year", "price", "mileage", "page"}

# Fields of the no-code tool's raw ad exports, by the raw ad field they hold.
RAW_AD_FIELDS = {
    "title": "titre_annonce", "region": "region", "price": "prix", "mileage": "kilometrage",
    "gearbox": "boite_vitesses", "fuel": "carburant", "posted": "date_publication",
}

VEHICLE_EXPORT_COLUMNS = ["brand", "model", "year", "price", "mileage", "gearbox", "region",
                          "fuel", "posted", "title", "page"]


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.export_files(spark, folder)


def export_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return E.inventory(E.parsed(_files(spark, folder), EXPORTS_FOLDER, (".csv", ".json")))


def read_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    return E.cells(E.parsed(_files(spark, folder), EXPORTS_FOLDER, (".csv",)))


def read_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    return E.cells(E.parsed(_files(spark, folder), EXPORTS_FOLDER, (".json",)))


def preview_exports(spark: SparkSession, folder: str) -> DataFrame:
    """First 200 records of every readable CSV or JSON export."""
    p = E.parsed(_files(spark, folder), EXPORTS_FOLDER, (".csv", ".json"))
    return E.cells(p.where(F.col("record") <= PREVIEW_RECORDS))


def read_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reload of cleaned ad CSV exports: English column names, empty
    cells NULL, whole numbers written with or without '.0' as longs."""
    p = E.parsed(_files(spark, folder), CLEAN_FOLDER, (".csv",)).where(F.col("record") > 0)
    cols = []
    for src, dst in CLEAN_CSV_COLUMNS:
        v = F.nullif(E.field_value(src), F.lit(""))
        cols.append((whole_number(v) if dst in WHOLE_NUMBER_COLUMNS else v).alias(dst))
    return p.select("path", "record", *cols)


def clean_exported_ads(parsed: DataFrame) -> DataFrame:
    """Clean ads of parsed export files, whatever fields their records have: a
    record with an ad title is an ad, a field it lacks is ''. Each file is
    cleaned by itself, its records in file order."""
    ads = parsed.where(F.col("record") > 0).where(E.has_field(RAW_AD_FIELDS["title"]))
    page = E.field_value("page")
    raw = ads.select("path", "record", F.when(page.rlike(r"^[0-9]+\z"), page.try_cast("long")).alias("page"), *(
        F.when(E.has_field(field), E.field_value(field)).otherwise(F.lit("")).alias(name)
        for name, field in RAW_AD_FIELDS.items()))
    typed = C.typed_vehicles(raw, ("path", "record", "page"))
    return C.keep_first(typed, ["path", "title", "price", "mileage"], ["record"]).select(
        "path", "record", *VEHICLE_EXPORT_COLUMNS)


def ingest_vehicle_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Clean typed ads of all raw CSV and JSON exports. Files that cannot be
    read are listed, with the reason, in a table next to the parsed records."""
    checkpoint_root(spark)
    parsed = E.parsed(_files(spark, folder), EXPORTS_FOLDER, (".csv", ".json")).checkpoint()
    report = new_work_dir(spark, "vehicle-exports") + "/unreadable"
    E.unreadable(parsed).write.parquet(report)
    log.info("Export files that could not be read are listed in %s", report)
    return clean_exported_ads(parsed)


def write_vehicles_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean ads as a CSV folder (header, UTF-8 with byte-order
    mark), replacing any previous export, and return the export read back as
    text."""
    clean = C.clean_vehicles(tables.vehicle_raw(spark, folder)).select(*VEHICLE_EXPORT_COLUMNS)
    out = new_work_dir(spark, "vehicles-csv") + "/export"
    csv_export.write(clean, out)
    return csv_export.read_text(spark, out)
