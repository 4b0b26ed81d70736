"""Column expressions that parse and normalise scraped text.

Every function here takes and returns a ``Column`` and compiles to built-in
Spark SQL expressions, so cleaning stays inside whole-stage code generation
with no Python worker.

Whitespace follows Python's ``str.split()`` definition: ASCII controls, the
information separators U+001C..U+001F, NEL, and every Unicode space separator
(no-break and narrow no-break spaces included).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One whitespace character, as Python's str.isspace() defines it; the same
# pattern means the same set in Java regex and in RE2.
WS = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"

# Compound brand names recognised at the start of an ad title, in the order
# they are tried (case-insensitive prefix match, spelled as listed).
COMPOUND_BRANDS = [
    "Land Rover", "Alfa Romeo", "Aston Martin", "Great Wall",
    "Mercedes Benz", "Mercedes-Benz", "Range Rover", "Rolls Royce",
]

# Gearbox labels keyed by their stripped, lower-cased raw text.
GEARBOX_LABELS = {
    "manuelle": "Manuelle",
    "automatique": "Automatique",
    "semi-automatique": "Semi-automatique",
}
GEARBOX_UNKNOWN = "Non renseignée"

# Star-rating words and their values.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (Unicode-aware, unlike ``trim``)."""
    return F.regexp_replace(col_(c), f"^{WS}+|{WS}+$", "")


def squish(c: Column | str) -> Column:
    """Collapse every whitespace run to one space, then strip."""
    return F.regexp_replace(F.regexp_replace(col_(c), f"{WS}+", " "), "^ | $", "")


def has_text(c: Column | str) -> Column:
    """Whether a text holds anything but whitespace; false for NULL."""
    return F.coalesce(col_(c).rlike(f"[^{WS[1:]}"), F.lit(False))


def blank_to_null(c: Column | str, blanks: tuple[str, ...] = ("", "nan")) -> Column:
    """The values in ``blanks`` (by default '' and the text 'nan') become NULL."""
    c = col_(c)
    return F.when(~c.isin(*blanks), c)


def parse_decimal(c: Column | str) -> Column:
    """Keep ASCII digits and dots and read a double; NULL when that fails.

    Signs and commas are dropped on purpose: '12,50' reads as 1250.
    """
    digits = F.regexp_replace(col_(c), "[^0-9.]", "")
    return F.when(digits.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"), digits.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Concatenate every ASCII digit and read a 64-bit integer.

    NULL when there is no digit or the number does not fit in 64 bits, so
    '1.5' reads as 15 and '2,5 M' as 25.
    """
    return F.regexp_replace(col_(c), "[^0-9]", "").try_cast("long")


def stock_flag(c: Column | str) -> Column:
    """True when the lower-cased availability text contains 'in stock'; never NULL."""
    return F.coalesce(F.lower(col_(c)).contains("in stock"), F.lit(False))


def stock_label(flag: Column) -> Column:
    return F.when(flag, F.lit("En stock")).otherwise(F.lit("Rupture de stock"))


def rating_value(c: Column | str) -> Column:
    """Exact star-rating word (case-sensitive) to 1..5, else NULL."""
    pairs = [x for k, v in RATING_WORDS.items() for x in (F.lit(k), F.lit(v).cast("long"))]
    return F.try_element_at(F.create_map(*pairs), col_(c))


def rating_token(class_attr: Column | str) -> Column:
    """First class token that is exactly a rating word, else ''."""
    tokens = F.split(col_(class_attr), f"{WS}+")
    words = F.filter(tokens, lambda t: t.isin(*RATING_WORDS))
    return F.coalesce(F.get(words, 0), F.lit(""))


def gearbox_label(c: Column | str) -> Column:
    """Normalise a gearbox text to one of three labels or 'Non renseignée'."""
    key = F.lower(strip(c))
    pairs = [F.lit(x) for kv in GEARBOX_LABELS.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(GEARBOX_UNKNOWN))


def fuel_type(c: Column | str) -> Column:
    """Stripped text of the leftmost non-empty parenthesised group; NULL if none."""
    inner = F.regexp_extract(col_(c), r"\(([^)]+)\)", 1)
    return strip(F.nullif(inner, F.lit("")))


def split_title(c: Column | str) -> Column:
    """Split an ad title into ``struct(year long, brand string, model string)``.

    Convenience form of ``with_title_parts`` for a single expression; jobs
    use ``with_title_parts``, which computes each intermediate once.
    """
    title = squish(c)
    year_txt = title_year_text(c)
    rest = _rest(title, year_txt)
    cb = _compound_brand(F.lower(rest))
    empty = F.coalesce(title == "", F.lit(True))
    words = F.split(rest, " ", 2)
    remainder = F.nullif(strip(F.substring(rest, F.length(cb) + 1, 1 << 30)), F.lit(""))
    brand = F.when(empty, F.lit(None).cast("string")).when(cb.isNotNull(), cb).otherwise(F.get(words, 0))
    model = F.when(empty, F.lit(None).cast("string")).when(cb.isNotNull(), remainder) \
        .otherwise(F.get(words, 1))
    return F.struct(title_year(c).alias("year"), brand.alias("brand"), model.alias("model"))


# A leading 19xx / 20xx (after leading whitespace) followed by a non-word
# character or the end. Squishing never changes whether it matches, so the
# year is read from the raw title with this one pattern.
YEAR_PATTERN = r"^[\s\p{Z}\x0b\x1c-\x1f\x85]*((?:19|20)[0-9]{2})(?:[^\p{L}\p{N}_]|\z)"


def title_year_text(c: Column | str) -> Column:
    """The leading model year of a raw title as text, '' if none."""
    return F.regexp_extract(col_(c), YEAR_PATTERN, 1)


def title_year(c: Column | str) -> Column:
    """The leading model year of a raw title, NULL if none (no range check)."""
    y = title_year_text(c)
    return F.when(y != "", y.cast("long"))


def _rest(title: Column, year_txt: Column) -> Column:
    return F.when(year_txt != "", F.regexp_replace(F.substring(title, 5, 1 << 30), "^ ", "")) \
        .otherwise(title)


def _compound_brand(low: Column) -> Column:
    out = None
    for b in COMPOUND_BRANDS:
        hit = low.startswith(b.lower())
        out = F.when(hit, F.lit(b)) if out is None else out.when(hit, F.lit(b))
    return out


def with_title_parts(df: DataFrame, title: str = "title") -> DataFrame:
    """Add ``year``, ``brand`` and ``model`` split from ``title``.

    1. Squish whitespace; an empty or NULL title gives three NULLs.
    2. A leading 19xx or 20xx followed by a non-word character (or the end)
       is the year; it is removed and the rest stripped.
    3. The first compound brand that prefixes the rest, ignoring case and word
       boundaries, is the brand as spelled in the list; the stripped remainder
       is the model (NULL if empty).
    4. Otherwise the first space-separated word is the brand and the rest the
       model (NULL if none); a year-only title gives brand ''.

    Each step is its own projection over named intermediates, so the
    squish, the year match and the lower-casing run once per row, and a
    filter on ``year`` costs a single pattern match wherever the optimizer
    places it.
    """
    keep = df.columns
    s1 = df.withColumn("_yt", title_year_text(title)).withColumn("_sq", squish(title))
    s2 = s1.withColumn("_rest", _rest(F.col("_sq"), F.col("_yt")))
    s3 = s2.withColumn("_low", F.lower("_rest"))
    s4 = s3.withColumn("_cb", _compound_brand(F.col("_low")))
    s5 = s4.withColumn("_rem", F.when(F.col("_cb").isNotNull(),
                                      strip(F.substring("_rest", F.length("_cb") + 1, 1 << 30))))
    empty = F.coalesce(F.col("_sq") == "", F.lit(True))
    words = F.split("_rest", " ", 2)
    year = F.when(F.col("_yt") != "", F.col("_yt").cast("long"))
    brand = F.when(empty, F.lit(None).cast("string")).when(F.col("_cb").isNotNull(), F.col("_cb")) \
        .otherwise(F.get(words, 0))
    model = F.when(empty, F.lit(None).cast("string")) \
        .when(F.col("_cb").isNotNull(), F.nullif("_rem", F.lit(""))).otherwise(F.get(words, 1))
    return s5.select(*keep, year.alias("year"), brand.alias("brand"), model.alias("model"))


def coerce_numeric(c: Column | str) -> Column:
    """Strict number parse of text, with no character stripping: a decimal
    number (optional sign, fraction, exponent, surrounding spaces) becomes a
    double; anything else, NaN included, is NULL."""
    c = col_(c)
    pattern = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
    return F.when(c.rlike(pattern), F.trim(c).try_cast("double"))


def whole_number(c: Column | str) -> Column:
    """A whole number written with or without a trailing '.0' (as a float
    export writes integers) becomes a long; anything else is NULL."""
    c = col_(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.0)?\z"),
                  F.regexp_replace(c, r"\.0$", "").try_cast("long"))
