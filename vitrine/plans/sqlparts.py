"""Reference SQL (DuckDB dialect) shared by the per-query reference queries.

The reference queries restate each job's rules as plain SQL over the input
tables so tests can compare the Spark jobs against an independent engine.
"""

# One whitespace character as Python's str.isspace() defines it (RE2 syntax).
WS = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def squish_sql(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '{WS}+', ' ', 'g'), '^ | $', '', 'g')"


def digits_long_sql(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({x}, '[^0-9]', '', 'g'), '') AS BIGINT)"


def decimal_sql(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9.]', '', 'g')"
    return (f"CASE WHEN regexp_full_match({d}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST({d} AS DOUBLE) END")
