"""Feedback-response jobs: scoring, validation and branching, batch or stream.

Each public function takes ``(spark, folder)`` and returns a DataFrame; the
``*_SQL`` constants restate the batch results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import feedback as FB
from vitrine.session import checkpoint_root, new_work_dir
from vitrine.sinks.store import TABLES, Store, Write
from vitrine.sources import tables
from vitrine.streaming import feedback as STREAM


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return FB.dedupe_responses(tables.feedback_responses(spark, folder))


def score_responses(spark: SparkSession, folder: str) -> DataFrame:
    return FB.score(_responses(spark, folder))


def validate_responses(spark: SparkSession, folder: str) -> DataFrame:
    return FB.violations(_responses(spark, folder))


def apply_skip_logic(spark: SparkSession, folder: str) -> DataFrame:
    return FB.apply_skip_logic(_responses(spark, folder))


def ingest(responses: DataFrame, store: Store, load_id: str, now: dt.datetime | None = None) -> None:
    """Load responses into the store: those the form would have taken go to
    ``feedback``, typed and scored, the others with their violations to
    ``feedback_quarantine``. Both tables appear together."""
    checkpoint_root(responses.sparkSession)
    judged = FB.judged(FB.dedupe_responses(responses)).checkpoint()  # judged once, split into two tables
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    store.publish(load_id, now, Write("feedback", FB.accepted(judged)), Write("feedback_quarantine", FB.refused(judged)))


def ingest_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Load all responses into a fresh store; returns the accepted ones."""
    store = Store(spark, new_work_dir(spark, "feedback-store"))
    ingest(tables.feedback_responses(spark, folder), store, load_id=f"feedback@{folder}")
    return store.read("feedback")


def feedback_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many responses chose each answer of each closed question."""
    return FB.answer_counts(_responses(spark, folder))


def rating_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the form's ten statements go with a high or low rating."""
    return FB.rating_drivers(_responses(spark, folder))


def _stream_to_table(spark: SparkSession, folder: str, build, purpose: str) -> DataFrame:
    work = new_work_dir(spark, purpose)
    result = build(tables.table_stream(spark, folder, "feedback_responses"))
    STREAM.run_until_caught_up(result, f"{work}/table", f"{work}/checkpoint")
    return spark.read.schema(result.schema).parquet(f"{work}/table")


def score_responses_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scoring stream over the response files until caught up and
    return the rows it wrote."""
    return _stream_to_table(spark, folder, STREAM.scored, "score-stream")


def validate_responses_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the validation stream until caught up and return the violations."""
    return _stream_to_table(spark, folder, STREAM.violations, "validate-stream")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the input tables.

_JS_WS = r"[\t\n\x0b\f\r\p{Zs}\x{2028}\x{2029}\x{feff}]"
_WS = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"



def _based(base: int) -> str:
    """Value of the digits after a two-character prefix."""
    digits = "list_transform(string_split(lower(substr(tr, 3)), ''), lambda d: strpos('0123456789abcdef', d) - 1.0)"
    return f"list_reduce({digits}, lambda a, d: a * {base} + d)"


SCORE_RESPONSES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (response_id) response_id, rating FROM feedback_responses),
t AS (SELECT *, regexp_replace(rating, '^{_JS_WS}+|{_JS_WS}+$', '', 'g') AS tr FROM d),
n AS (SELECT *, CASE WHEN rating IS NULL OR tr = '' THEN 0.0
                     WHEN regexp_full_match(tr, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(tr AS DOUBLE)
                     WHEN tr IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE
                     WHEN regexp_full_match(tr, '0[xX][0-9a-fA-F]+') THEN {_based(16)}
                     WHEN regexp_full_match(tr, '0[oO][0-7]+') THEN {_based(8)}
                     WHEN regexp_full_match(tr, '0[bB][01]+') THEN {_based(2)} END AS v FROM t)
SELECT response_id, rating,
       CASE WHEN v >= 9 THEN 'Excellent' WHEN v >= 7 THEN 'Très bon' WHEN v >= 5 THEN 'Bon'
            WHEN v >= 3 THEN 'Passable' ELSE 'Médiocre' END AS satisfaction
FROM n
"""

SCORE_RESPONSES_STREAM_SQL = SCORE_RESPONSES_SQL

APPLY_SKIP_LOGIC_SQL = """
SELECT DISTINCT ON (response_id) response_id,
       CASE WHEN role = 'Autre' THEN other_role END AS other_role,
       CASE WHEN first_use = 'Non' THEN prior_uses END AS prior_uses,
       CASE WHEN had_problems = 'Oui' THEN problem_types END AS problem_types,
       CASE WHEN had_problems = 'Oui' THEN problem_detail END AS problem_detail
FROM feedback_responses
"""


def _in(col: str, labels: list[str]) -> str:
    quoted = ", ".join("'" + x.replace("'", "''") + "'" for x in labels)
    return f"{col} IN ({quoted})"


def _blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '{_WS}*'))"


def _validate_sql() -> str:
    parts = ["SELECT response_id, 'evaluated_on' AS question, 'missing' AS code FROM d "
             "WHERE evaluated_on IS NULL"]
    for q, labels in FB.REQUIRED_CHOICES:
        parts.append(f"SELECT response_id, '{q}', CASE WHEN {_blank(q)} THEN 'missing' "
                     f"WHEN NOT {_in(q, labels)} THEN 'invalid_choice' END FROM d")
    parts.append(f"SELECT response_id, 'other_role', 'missing' FROM d "
                 f"WHERE role = 'Autre' AND {_blank('other_role')}")
    parts.append(f"SELECT response_id, 'prior_uses', 'invalid_choice' FROM d WHERE first_use = 'Non' "
                 f"AND NOT {_blank('prior_uses')} AND NOT {_in('prior_uses', FB.PRIOR_USES)}")
    parts.append(f"SELECT response_id, 'features_tested', CASE "
                 f"WHEN features_tested IS NULL OR len(features_tested) = 0 THEN 'missing' "
                 f"WHEN len(list_filter(features_tested, lambda x: x IS NULL OR NOT {_in('x', FB.FEATURES)})) > 0 "
                 f"THEN 'invalid_choice' END FROM d")
    parts.append(f"SELECT response_id, 'problem_types', 'invalid_choice' FROM d "
                 f"WHERE had_problems = 'Oui' AND len(problem_types) > 0 AND "
                 f"len(list_filter(problem_types, lambda x: x IS NULL OR NOT {_in('x', FB.PROBLEM_TYPES)})) > 0")
    trimmed = f"regexp_replace(rating, '^{_WS}+|{_WS}+$', '', 'g')"
    parts.append(f"SELECT response_id, 'rating', CASE WHEN {_blank('rating')} THEN 'missing' "
                 f"WHEN NOT (regexp_full_match({trimmed}, '[0-9]+') "
                 f"AND coalesce(TRY_CAST({trimmed} AS BIGINT) BETWEEN 0 AND 10, false)) "
                 f"THEN 'invalid_rating' END FROM d")
    for q in FB.REQUIRED_TEXTS:
        parts.append(f"SELECT response_id, '{q}', 'missing' FROM d WHERE {_blank(q)}")
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH d AS (SELECT DISTINCT ON (response_id) * FROM feedback_responses),\n"
            f"v(response_id, question, code) AS ({body})\n"
            f"SELECT response_id, question, code FROM v WHERE code IS NOT NULL")


VALIDATE_RESPONSES_SQL = _validate_sql()
VALIDATE_RESPONSES_STREAM_SQL = VALIDATE_RESPONSES_SQL


def _ingest_sql() -> str:
    typed = {"other_role": "CASE WHEN role = 'Autre' THEN other_role END",
             "prior_uses": "CASE WHEN first_use = 'Non' THEN prior_uses END",
             "problem_types": "CASE WHEN had_problems = 'Oui' THEN problem_types END",
             "problem_detail": "CASE WHEN had_problems = 'Oui' THEN problem_detail END",
             "rating": f"CAST(regexp_replace(rating, '^{_WS}+|{_WS}+$', '', 'g') AS BIGINT)",
             "satisfaction": "satisfaction"}
    columns = ", ".join(f"{typed[c]} AS {c}" if c in typed else c for c in TABLES["feedback"].names)
    return (f"WITH bad AS ({VALIDATE_RESPONSES_SQL}), s AS ({SCORE_RESPONSES_SQL}),\n"
            f"r AS (SELECT DISTINCT ON (response_id) * FROM feedback_responses)\n"
            f"SELECT {columns} FROM (SELECT r.*, s.satisfaction FROM r JOIN s USING (response_id)\n"
            f"WHERE response_id NOT IN (SELECT response_id FROM bad))")


INGEST_FEEDBACK_SQL = _ingest_sql()


def _summary_sql() -> str:
    digits = f"regexp_replace(rating, '^{_WS}+|{_WS}+$', '', 'g')"
    given = {"prior_uses": "CASE WHEN first_use = 'Non' THEN [prior_uses] END",
             "problem_types": "CASE WHEN had_problems = 'Oui' THEN problem_types END",
             "features_tested": "features_tested", "satisfaction": "[satisfaction]",
             "rating": f"CASE WHEN regexp_full_match({digits}, '[0-9]+') THEN [TRY_CAST({digits} AS BIGINT)::VARCHAR] END"}
    parts = []
    for question, labels in FB.CLOSED_QUESTIONS.items():
        answers = ", ".join("'" + x.replace("'", "''") + "'" for x in labels)
        parts.append(f"SELECT '{question}' AS question, [{answers}] AS labels, "
                     f"list_distinct({given.get(question, f'[{question}]')}) AS chosen FROM r")
    return (f"WITH s AS ({SCORE_RESPONSES_SQL}), r AS (SELECT d.*, s.satisfaction FROM "
            f"(SELECT DISTINCT ON (response_id) * FROM feedback_responses) d JOIN s USING (response_id)),\n"
            "a AS (" + "\nUNION ALL\n".join(parts) + "),\n"
            "n AS (SELECT question, count(*) FILTER (WHERE list_has_any(labels, chosen)) AS answered FROM a GROUP BY question),\n"
            "p AS (SELECT question, unnest(labels) AS answer, labels, chosen FROM a)\n"
            "SELECT question, answer, count(*) FILTER (WHERE list_contains(chosen, answer)) AS responses,\n"
            "  100.0::DOUBLE * count(*) FILTER (WHERE list_contains(chosen, answer)) / nullif(answered, 0) AS share\n"
            "FROM p JOIN n USING (question) GROUP BY question, answer, answered")


FEEDBACK_SUMMARY_SQL = _summary_sql()
