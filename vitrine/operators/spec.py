"""Extraction driven by stored selector-tree specs.

A spec names start URLs (with ``[a-b]`` page ranges) and a tree of selectors
linked by ``parentSelectors``: element selectors open a scope per match, text
and attribute selectors read values, link selectors read an absolute URL whose
stored page is read by the link's child selectors.

Plan: every stored page is parsed once, where it lies. A start page yields its
records; any other page yields, for each link selector that has children, the
values those children find on it. The tree is then walked one level of links at
a time, each level a join of link values with the pages read, so page bodies
never cross a shuffle. A link below itself (a "next page" link) is followed
until it leads to no new page.

Specs are configuration written by people; they are read to the driver.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import html as H
from vitrine.session import checkpoint_root, ship_package

ELEMENT, LINK, ATTRIBUTE = "SelectorElement", "SelectorLink", "SelectorElementAttribute"
ROOT = "_root"
VALUES = "array<struct<position:long,field:string,item:long,value:string>>"
RECORD = ["spec_id", "crawl_id", "url", "position"]
COLUMNS = [*RECORD, "field", "item", "value"]


class Spec:
    """A spec with its selectors by parent."""

    def __init__(self, spec_id: str, text: str):
        self.spec_id, body = spec_id, json.loads(text)
        self.start_urls = body.get("startUrl") or []
        self.selectors = body.get("selectors") or []
        self.below: dict[str, list[dict]] = {}
        for s in self.selectors:
            for parent in s.get("parentSelectors") or []:
                self.below.setdefault(parent, []).append(s)

    def fields(self, parent: str, within: tuple = ()) -> list[dict]:
        """Value and link selectors that read the page on which ``parent`` opens."""
        out = []
        for s in self.below.get(parent, []):
            if s["type"] != ELEMENT:
                out.append(s)
            elif s["id"] not in within:
                out += self.fields(s["id"], (*within, s["id"]))
        return out

    def links(self, parents) -> set[str]:
        """Links with children of their own that are read under ``parents``."""
        return {s["id"] for p in parents for s in self.fields(p) if s["type"] == LINK and s["id"] in self.below}


# -- one page (Python worker) -------------------------------------------------


def _matches(sel: dict, scope: H.Element | None) -> list[H.Element]:
    if scope is None:
        return []
    css = H.css(sel.get("selector") or "*")
    if sel.get("multiple"):
        return css.all(scope)
    first = css.first(scope)
    return [first] if first is not None else []


def _value(sel: dict, el: H.Element, url: str) -> str:
    if sel["type"] == ATTRIBUTE:
        return el.attrs.get(sel.get("extractAttribute") or "") or ""
    if sel["type"] == LINK:
        return H.absolute_url(url, el.attrs.get("href"))
    text = el.text()
    if sel.get("regex"):
        found = re.search(sel["regex"], text)
        return found[0] if found else ""
    return text


def read_scope(spec: Spec, parent: str, scope: H.Element | None, url: str, out: dict[str, list[str]],
               within: tuple = ()) -> dict[str, list[str]]:
    """Values by field of the selectors under ``parent``, in document order;
    '' where a selector finds nothing. Nested elements add their values to
    those of the record around them."""
    for sel in spec.below.get(parent, []):
        found = _matches(sel, scope)
        if sel["type"] != ELEMENT:
            out.setdefault(sel["id"], []).extend([_value(sel, el, url) for el in found] or [""])
        elif found or sel["id"] not in within:
            for el in found or [None]:
                read_scope(spec, sel["id"], el, url, out, (*within, sel["id"]))
    return out


def read_records(spec: Spec, page: H.Element, url: str) -> Iterator[dict[str, list[str]]]:
    """Values of a start page: first those outside any element (position 0),
    then those of each element match."""
    top = Spec.__new__(Spec)
    top.below = {ROOT: [s for s in spec.below.get(ROOT, []) if s["type"] != ELEMENT]}
    yield read_scope(top, ROOT, page, url, {})
    for sel in spec.below.get(ROOT, []):
        if sel["type"] == ELEMENT:
            for el in _matches(sel, page):
                yield read_scope(spec, sel["id"], el, url, {})


def read_pages(batches, specs: dict[str, Spec]):
    """mapInArrow body. A page with ``spec_ids`` is a start page of those
    specs; any other is read for the links of all specs."""
    import pyarrow as pa
    values = pa.list_(pa.struct([("position", pa.int64()), ("field", pa.string()), ("item", pa.int64()), ("value", pa.string())]))
    schema = pa.schema([("spec_id", pa.string()), ("page_id", pa.int64()), ("crawl_id", pa.int64()), ("url", pa.string()),
                        ("link", pa.string()), ("found", values)])
    every_link = {s.spec_id: sorted(x["id"] for x in s.selectors if x["type"] == LINK and x["id"] in s.below)
                  for s in specs.values()}
    for batch in batches:
        for row in batch.to_pylist():
            page, rows = H.parse(row["html"]), []
            for spec_id in row["spec_ids"] or []:
                rows.append((spec_id, ROOT, enumerate(read_records(specs[spec_id], page, row["url"]))))
            if row["spec_ids"] is None:
                rows = [(s, link, [(0, read_scope(specs[s], link, page, row["url"], {}))])
                        for s, links in every_link.items() for link in links]
            yield pa.RecordBatch.from_pylist([
                {"spec_id": spec_id, "page_id": row["page_id"], "crawl_id": row["crawl_id"], "url": row["url"], "link": link,
                 "found": [{"position": n, "field": field, "item": k, "value": v}
                           for n, record in records for field, texts in record.items() for k, v in enumerate(texts, 1)]}
                for spec_id, link, records in rows], schema=schema)


# -- plan -----------------------------------------------------------------------


def start_urls(specs: DataFrame) -> DataFrame:
    """spec_id, url for every start URL, page ranges '[a-b]' expanded."""
    rng = r"\[([0-9]+)-([0-9]+)\]"
    t = specs.select("spec_id", F.explode(F.from_json("spec", "struct<startUrl:array<string>>").startUrl).alias("tpl"))
    has = F.col("tpl").rlike(rng)
    lo = F.when(has, F.regexp_extract("tpl", rng, 1).cast("long")).otherwise(F.lit(1))
    hi = F.when(has, F.regexp_extract("tpl", rng, 2).cast("long")).otherwise(F.lit(1))
    pages = t.select("spec_id", "tpl", has.alias("_r"), F.explode(F.sequence(lo, F.greatest(lo, hi))).alias("n"))
    url = F.when(F.col("_r"), F.regexp_replace("tpl", rng, F.col("n").cast("string"))).otherwise(F.col("tpl"))
    return pages.select("spec_id", url.alias("url")).distinct()


def _read(pages: DataFrame, specs: dict[str, Spec]) -> DataFrame:
    """Each page's values once: written, as several steps read them."""
    found = pages.select("page_id", "crawl_id", "url", "html", "spec_ids").mapInArrow(
        lambda batches: read_pages(batches, specs),
        f"spec_id string, page_id long, crawl_id long, url string, link string, found {VALUES}")
    return found.dropDuplicates(["spec_id", "page_id", "link"]).checkpoint()


def walk_specs(specs: DataFrame, start_pages: DataFrame, linked_pages: DataFrame) -> DataFrame:
    """Every value that the specs find: spec_id, crawl_id, url (the start page),
    position (the record on it, from 1; 0 for values outside any element),
    field (selector id), item (1, 2 ... in document order), value.

    A selector that matches nothing gives one '', a link whose page is not
    stored one NULL for each field under it.
    """
    spark = specs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    parsed = {r.spec_id: Spec(r.spec_id, r.spec) for r in specs.select("spec_id", "spec").distinct().collect()}

    starts = start_urls(specs).groupBy("url").agg(F.collect_list("spec_id").alias("spec_ids"))
    first = _read(start_pages.where("html IS NOT NULL").join(starts, "url"), parsed)
    level = first.select("spec_id", "crawl_id", "url", F.inline("found")).withColumn("trail", F.array().cast("array<long>"))
    levels, active = [level], {s.spec_id: s.links([ROOT]) for s in parsed.values()}
    if not any(active.values()):
        return level.select(*COLUMNS)

    pages = _read(linked_pages.where("html IS NOT NULL").withColumn("spec_ids", F.lit(None).cast("array<string>")), parsed)
    pages = pages.select("spec_id", "crawl_id", "link", F.col("url").alias("target"), "found")
    # What a link gives when its page is missing: one row per field in the specs.
    unread = spark.createDataFrame(
        [(s.spec_id, x["id"], [(f["id"], 1, None) for f in s.fields(x["id"])])
         for s in parsed.values() for x in s.selectors if x["type"] == LINK and x["id"] in s.below],
        "spec_id string, link string, unread array<struct<field:string,item:long,value:string>>")
    followed = None
    while any(active.values()):
        links = (level.withColumnRenamed("field", "link").join(F.broadcast(unread), ["spec_id", "link"])
                 .select(*RECORD, "link", "unread", F.nullif("value", F.lit("")).alias("target"),
                         F.concat("trail", F.array("item")).alias("trail")))
        below = {s: parsed[s].links(ids) for s, ids in active.items()}
        if any(below[s] & active[s] for s in below):  # a link below itself
            keys = [*RECORD, "link", "target"]
            links = links.dropDuplicates(keys)
            links = (links if followed is None else links.join(followed, keys, "left_anti")).checkpoint()
            followed = links.select(*keys) if followed is None else followed.unionByName(links.select(*keys))
            if links.isEmpty():
                break
        found = F.transform("found", lambda v: F.struct(v.field.alias("field"), v.item.alias("item"), v.value.alias("value")))
        level = (links.join(pages, ["spec_id", "crawl_id", "link", "target"], "left")
                 .select(*RECORD, F.inline(F.coalesce(found, "unread")), "trail"))
        levels.append(level)
        active = below
    rows = reduce(DataFrame.unionByName, levels)
    several = any(x.get("multiple") and x["type"] in (LINK, ELEMENT) and x.get("parentSelectors") != [ROOT] for s in parsed.values()
                  for x in s.selectors)
    if several or followed is not None:  # several pages may give one field of a record
        rows = rows.withColumn("item", F.row_number().over(
            Window.partitionBy(*RECORD, "field").orderBy("trail", "item")).cast("long"))
    return rows.select(*COLUMNS)


def extract_by_spec(specs: DataFrame, pages: DataFrame) -> DataFrame:
    """Values of ``walk_specs`` over pages of any kind; the position is called
    ``record``."""
    return walk_specs(specs, pages, pages).withColumnRenamed("position", "record")


def write_raw_exports(specs: DataFrame, rows: DataFrame, folder: str) -> list[str]:
    """Save each spec's records as JSON lines in a folder of its own; a field
    that can have several values is a list. Returns the folders."""
    folders = []
    for spec_id, text in specs.select("spec_id", "spec").distinct().collect():
        spec = Spec(spec_id, text)
        chosen = []
        for name, several in sorted({s["id"]: bool(s.get("multiple")) for s in spec.selectors if s["type"] != ELEMENT}.items()):
            mine = F.when(F.col("field") == name, F.struct("item", "value"))
            values = F.transform(F.sort_array(F.collect_list(mine)), lambda x: x.value)
            chosen.append((values if several else F.get(values, 0)).alias(name))
        if chosen:
            folders.append(f"{folder}/{len(folders) + 1}")
            (rows.where(F.col("spec_id") == spec_id).groupBy("crawl_id", "url", "position").agg(*chosen)
             .write.option("ignoreNullFields", "false").json(folders[-1]))
    return folders
