"""Raw exported files (CSV and JSON) stored as rows of a file table.

The file table has one row per file (``path``, ``content`` bytes). Each file
is decoded and parsed in one task with the standard ``csv`` / ``json``
modules inside ``mapInArrow``, emitting one row per record with its cells,
plus one status row per file carrying its record and field counts or the
reason it could not be read. Everything after parsing (filters, explode,
typing) is planned by Spark.
"""

from __future__ import annotations

import csv
import io
import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import ship_package

PARSED_SCHEMA = ("path string, record long, cells array<struct<field:string,value:string>>, "
                 "rows long, columns long, error string")
RECORDS_PER_BATCH = 2000


def files_in(files: DataFrame, folder: str, extensions: tuple[str, ...]) -> DataFrame:
    """Files directly inside ``folder`` (not in sub-folders) whose name ends
    with one of ``extensions``, ignoring case."""
    prefix = folder.rstrip("/") + "/"
    ext = "|".join(e.lstrip(".") for e in extensions)
    name = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return (files.where(F.col("path").startswith(prefix))
            .where(~name.contains("/") & name.rlike(f"(?i)\\.({ext})\\z")))


def _csv_records(text: str):
    """Header-driven CSV records as (header, rows)."""
    csv.field_size_limit(1 << 31)  # a cell may be as long as its file
    # The reader ends records at a lone CR too, so a character that the text
    # lacks stands in for those until the cells are read.
    stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
    source = io.StringIO(re.sub(r"\r(?!\n)", stand_in, text), newline="")
    rows = [[c.replace(stand_in, "\r") for c in r] for r in csv.reader(source) if r]
    if not rows:
        return [], []
    header = rows[0]
    width = len(header)
    data = [[(r[i] if i < len(r) else "") for i in range(width)] for r in rows[1:]]
    return header, data


class _NumberText(str):
    """A JSON number kept as the text it was written with."""


def _json_source(v) -> str:
    """Compact JSON of a parsed value, its numbers as they were written."""
    if isinstance(v, _NumberText):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(f"{_json_source(k)}:{_json_source(x)}" for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(_json_source, v)) + "]"
    return json.dumps(v, ensure_ascii=False)


def _json_text(v) -> str | None:
    """Value of a record's field: strings as they are, null as None."""
    return v if v is None or isinstance(v, str) else _json_source(v)


def _not_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _loads(s: str):
    return json.loads(s, parse_int=_NumberText, parse_float=_NumberText, parse_constant=_not_json)


def _json_records(text: str):
    """Records of a JSON array of objects or of one object per non-empty line."""
    try:
        doc = _loads(text)
        if isinstance(doc, list) and all(isinstance(x, dict) for x in doc):
            return doc
        raise ValueError("not an array of objects")
    except ValueError:
        out = []
        for line in text.split("\n"):
            if line.strip():
                obj = _loads(line)
                if not isinstance(obj, dict):
                    raise ValueError("line is not a JSON object")
                out.append(obj)
        if not out:
            raise ValueError("no JSON records")
        return out


def parse_file(path: str, content: bytes):
    """(header, records) of one export file; records are lists of
    (field, value). Raises on bytes that are not UTF-8 or do not parse."""
    text = content.decode("utf-8")
    if text.startswith("\ufeff"):
        text = text[1:]
    if path.lower().endswith(".csv"):
        header, data = _csv_records(text)
        return header, [list(zip(header, r)) for r in data]
    recs = _json_records(text)
    fields: dict[str, None] = {}
    for r in recs:
        fields.update(dict.fromkeys(r))
    return list(fields), [[(k, _json_text(v)) for k, v in r.items()] for r in recs]


def parse_batches(batches):
    """mapInArrow body: a status row (record 0) per file, then its records."""
    import pyarrow as pa
    cell = pa.struct([("field", pa.string()), ("value", pa.string())])
    schema = pa.schema([("path", pa.string()), ("record", pa.int64()), ("cells", pa.list_(cell)),
                        ("rows", pa.int64()), ("columns", pa.int64()), ("error", pa.string())])

    def batch(rows):
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    for b in batches:
        for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
            try:
                header, records = parse_file(path, content or b"")
            except (ValueError, csv.Error, RecursionError) as e:  # RecursionError: nested too deeply
                yield batch([{"path": path, "record": 0, "cells": None, "rows": None,
                              "columns": None, "error": f"{type(e).__name__}: {e}"}])
                continue
            yield batch([{"path": path, "record": 0, "cells": None, "rows": len(records),
                          "columns": len(header), "error": None}])
            for start in range(0, len(records), RECORDS_PER_BATCH):
                chunk = records[start:start + RECORDS_PER_BATCH]
                yield batch([{"path": path, "record": start + i + 1,
                              "cells": [{"field": f, "value": v} for f, v in rec],
                              "rows": None, "columns": None, "error": None}
                             for i, rec in enumerate(chunk)])


def parsed(files: DataFrame, folder: str, extensions: tuple[str, ...]) -> DataFrame:
    """Status and record rows of the matching files of ``folder``."""
    ship_package(files.sparkSession)
    chosen = files_in(files, folder, extensions).select("path", "content")
    return chosen.mapInArrow(parse_batches, PARSED_SCHEMA)


def inventory(p: DataFrame) -> DataFrame:
    """path, name, rows, columns, error per file."""
    return (p.where(F.col("record") == 0)
            .select("path", F.regexp_extract("path", "([^/]*)\\z", 1).alias("name"),
                    "rows", "columns", "error")
            .orderBy("name"))


def cells(p: DataFrame) -> DataFrame:
    """path, record, field, value per record and field."""
    return p.where(F.col("record") > 0).select("path", "record", F.inline("cells"))


def unreadable(p: DataFrame) -> DataFrame:
    """path, error of the files that could not be read."""
    return p.where((F.col("record") == 0) & F.col("error").isNotNull()).select("path", "error")


def has_field(name: str):
    """Whether a record has a field ``name``, even if it is NULL."""
    return F.exists("cells", lambda c: c.field == name)


def field_value(name: str):
    """The value of field ``name`` in a record's cells (NULL if absent)."""
    return F.get(F.transform(F.filter("cells", lambda c: c.field == name), lambda c: c.value), 0)
