"""Feedback-form responses: branching, validation and satisfaction bands.

Every rule looks at one response only, so all three jobs are projections
(plus one deduplication of re-delivered responses) and run unchanged on a
batch table or on a stream.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import WS

# Answer labels of the form, per question (exact text, composed accents,
# straight apostrophe).
ROLES = ["Étudiant", "Enseignant", "Chercheur", "Analyste de données", "Développeur",
         "Chef de projet", "Autre"]
DEVICES = ["Ordinateur", "Tablette", "Smartphone"]
YES_NO = ["Oui", "Non"]
PRIOR_USES = ["2 à 3 fois", "4 à 5 fois", "Plus de 5 fois"]
LIKERT = ["Tout à fait en désaccord", "En désaccord", "Neutre", "D'accord", "Tout à fait d'accord"]
FEATURES = ["Collecte (scraping) de données", "Téléchargement", "Remplissage du formulaire",
            "Tableau de bord des données"]
PROBLEM_TYPES = ["Erreur de chargement", "Problème d'affichage", "Fonctionnalité non fonctionnelle",
                 "Perte de données", "Performance lente", "Interface confuse", "Autre"]
RECOMMEND = ["Oui, sans hésiter", "Oui, probablement", "Peut-être", "Probablement pas", "Non"]
REUSE = ["Oui, régulièrement", "Oui, occasionnellement", "Peut-être", "Probablement pas", "Non"]

UI_QUESTIONS = [f"ui_{i}" for i in range(1, 6)]
FEATURE_QUESTIONS = [f"feature_{i}" for i in range(1, 6)]

# Single-choice questions that must be answered, with their labels.
REQUIRED_CHOICES = (
    [("role", ROLES), ("device", DEVICES), ("first_use", YES_NO)]
    + [(q, LIKERT) for q in UI_QUESTIONS]
    + [(q, LIKERT) for q in FEATURE_QUESTIONS]
    + [("had_problems", YES_NO), ("would_recommend", RECOMMEND), ("would_reuse", REUSE)]
)
REQUIRED_TEXTS = ["strengths", "improvements"]

# Satisfaction bands: lower bound of the overall rating, label; below the last
# bound (or not a number) the band is the fallback.
SATISFACTION_BANDS = [(9, "Excellent"), (7, "Très bon"), (5, "Bon"), (3, "Passable")]
SATISFACTION_FALLBACK = "Médiocre"

# Whitespace that a JavaScript number conversion ignores around the text.
JS_WS = r"[\t\n\x0b\f\r\p{Zs}\x{2028}\x{2029}\x{feff}]"
JS_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Unsigned whole numbers in another base: prefix and digits.
JS_BASES = {16: r"^0[xX][0-9a-fA-F]+\z", 8: r"^0[oO][0-7]+\z", 2: r"^0[bB][01]+\z"}


def dedupe_responses(df: DataFrame) -> DataFrame:
    """Re-delivered responses are identical copies; keep one per response_id."""
    return df.dropDuplicates(["response_id"])


def applies() -> dict[str, Column]:
    """Conditions under which a conditional answer applies (exact match)."""
    return {
        "other_role": F.coalesce(F.col("role") == "Autre", F.lit(False)),
        "prior_uses": F.coalesce(F.col("first_use") == "Non", F.lit(False)),
        "problem_types": F.coalesce(F.col("had_problems") == "Oui", F.lit(False)),
        "problem_detail": F.coalesce(F.col("had_problems") == "Oui", F.lit(False)),
    }


def apply_skip_logic(df: DataFrame) -> DataFrame:
    """Blank out conditional answers that do not apply; kept values unchanged."""
    rel = applies()
    return df.select("response_id", *[F.when(rel[c], F.col(c)).alias(c) for c in rel])


def js_number(c: Column | str) -> Column:
    """The text read as a JavaScript ``Number()`` conversion reads it:
    surrounding whitespace ignored, '' and NULL are 0; decimal forms with
    optional sign, fraction and exponent, signed ``Infinity`` in this case only,
    and unsigned whole numbers after 0x, 0o or 0b. Anything else is not a
    number (NULL here)."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.regexp_replace(c, f"^{JS_WS}+|{JS_WS}+$", "")
    out = (F.when(c.isNull() | (t == ""), F.lit(0.0))
           .when(t.rlike(JS_DECIMAL) | t.rlike(r"^[+-]?Infinity\z"), t.try_cast("double")))
    for base, pattern in JS_BASES.items():
        out = out.when(t.rlike(pattern), F.conv(F.substring(t, 3, 1 << 30), base, 10).cast("double"))
    return out


def satisfaction_band(v: Column) -> Column:
    """Satisfaction band of a numeric overall rating (NULL: not a number)."""
    out = None
    for bound, label in SATISFACTION_BANDS:
        cond = v >= bound
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(SATISFACTION_FALLBACK))


def satisfaction(c: Column | str) -> Column:
    """Satisfaction band of an overall rating given as text."""
    return satisfaction_band(js_number(c))


def score(df: DataFrame) -> DataFrame:
    """response_id, rating as stored, and its satisfaction band."""
    return (df.select("response_id", "rating", js_number("rating").alias("_v"))
            .select("response_id", "rating", satisfaction_band(F.col("_v")).alias("satisfaction")))


def _blank_text(c: Column) -> Column:
    return c.isNull() | c.rlike(f"^{WS}*\\z")


def _blank_list(c: Column) -> Column:
    return c.isNull() | (F.size(c) == 0)


def _outside(c: Column, labels: list[str]) -> Column:
    return ~c.isin(*labels)


def _list_outside(c: Column, labels: list[str]) -> Column:
    return F.exists(c, lambda x: F.coalesce(~x.isin(*labels), F.lit(True)))


def found_violations() -> Column:
    """The questions that a response answers wrongly: array of (question, code).

    Codes: 'missing' (a required answer is blank), 'invalid_choice' (an answer
    or list item outside its labels), 'invalid_rating' (not ASCII digits worth
    0 to 10 after trimming). Answers that do not apply are never checked.
    """
    rel = applies()
    checks: list[tuple[str, Column]] = [("evaluated_on", F.when(F.col("evaluated_on").isNull(),
                                                                F.lit("missing")))]
    for q, labels in REQUIRED_CHOICES:
        c = F.col(q)
        checks.append((q, F.when(_blank_text(c), F.lit("missing"))
                       .when(_outside(c, labels), F.lit("invalid_choice"))))
    c = F.col("other_role")
    checks.append(("other_role", F.when(rel["other_role"] & _blank_text(c), F.lit("missing"))))
    c = F.col("prior_uses")
    checks.append(("prior_uses", F.when(rel["prior_uses"] & ~_blank_text(c) & _outside(c, PRIOR_USES),
                                        F.lit("invalid_choice"))))
    c = F.col("features_tested")
    checks.append(("features_tested", F.when(_blank_list(c), F.lit("missing"))
                   .when(_list_outside(c, FEATURES), F.lit("invalid_choice"))))
    c = F.col("problem_types")
    checks.append(("problem_types", F.when(rel["problem_types"] & ~_blank_list(c)
                                           & _list_outside(c, PROBLEM_TYPES), F.lit("invalid_choice"))))
    c = F.col("rating")
    t = F.regexp_replace(c, f"^{WS}+|{WS}+$", "")
    ok = t.rlike(r"^[0-9]+\z") & F.coalesce(t.try_cast("long").between(0, 10), F.lit(False))
    checks.append(("rating", F.when(_blank_text(c), F.lit("missing"))
                   .when(~ok, F.lit("invalid_rating"))))
    for q in REQUIRED_TEXTS:
        checks.append((q, F.when(_blank_text(F.col(q)), F.lit("missing"))))

    return F.array_compact(F.array(*[
        F.when(code.isNotNull(), F.struct(F.lit(q).alias("question"), code.alias("code")))
        for q, code in checks]))


def violations(df: DataFrame) -> DataFrame:
    """One row per response and violated question: response_id, question, code."""
    return df.select("response_id", F.inline(found_violations()))


def rating_digits() -> Column:
    """The overall rating as a whole number from 0 to 10 if it is typed as
    ASCII digits, with white space around them or not; else NULL."""
    t = F.regexp_replace("rating", f"^{WS}+|{WS}+$", "")
    value = F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("long"))
    return F.when(value <= 10, value)


def judged(df: DataFrame) -> DataFrame:
    """Whole responses, without the answers that do not apply, and their
    ``violations``."""
    return df.withColumns({c: F.when(applicable, F.col(c)) for c, applicable in applies().items()}) \
        .withColumn("violations", found_violations())


def accepted(judged_rows: DataFrame) -> DataFrame:
    """Responses without violations, with the rating as a number and scored."""
    return (judged_rows.where(F.size("violations") == 0).withColumn("rating", rating_digits())
            .withColumn("satisfaction", satisfaction_band(F.col("rating"))))


def refused(judged_rows: DataFrame) -> DataFrame:
    """Responses with violations, as typed."""
    return judged_rows.where(F.size("violations") > 0)


# Every closed question with its possible answers.
CLOSED_QUESTIONS = dict(REQUIRED_CHOICES) | {
    "prior_uses": PRIOR_USES, "features_tested": FEATURES, "problem_types": PROBLEM_TYPES,
    "rating": [str(k) for k in range(11)],
    "satisfaction": [label for _, label in SATISFACTION_BANDS] + [SATISFACTION_FALLBACK],
}
SEVERAL_ANSWERS = ("features_tested", "problem_types")


def answer_counts(df: DataFrame) -> DataFrame:
    """question, answer, responses, share for every closed question and
    possible answer, chosen or not. The share is among the responses that give
    the question at least one possible answer.

    Each response gives one row per question and chosen label, and one without
    a label per answered question; they are counted together.
    """
    spark = df.sparkSession
    rows = df.withColumns({c: F.when(applicable, F.col(c)) for c, applicable in applies().items()}) \
        .withColumns({"satisfaction": satisfaction("rating"), "rating": rating_digits().cast("string")})
    given = []
    for question, labels in CLOSED_QUESTIONS.items():
        chosen = F.col(question) if question in SEVERAL_ANSWERS else F.array(question)
        valid = F.array_intersect(chosen, F.array(*map(F.lit, labels)))  # each label once
        marked = F.when(F.size(valid) > 0, F.concat(valid, F.array(F.lit(None).cast("string"))))
        given.append(F.struct(F.lit(question).alias("question"),
                              F.coalesce(marked, F.array().cast("array<string>")).alias("answers")))
    counts = (rows.select(F.inline(F.array(*given))).select("question", F.explode("answers").alias("answer")).groupBy("question", "answer")
              .agg(F.count(F.lit(1)).alias("responses")))
    answered = counts.where("answer IS NULL").select("question", F.col("responses").alias("answered"))
    possible = spark.createDataFrame([(q, a) for q, labels in CLOSED_QUESTIONS.items() for a in labels],
                                     "question string, answer string")
    return (possible.join(counts, ["question", "answer"], "left").join(answered, "question", "left")
            .select("question", "answer", F.coalesce("responses", F.lit(0)).alias("responses"),
                    (100 * F.coalesce("responses", F.lit(0)) / F.col("answered")).alias("share")))


def rating_drivers(df: DataFrame) -> DataFrame:
    """How agreement with each of the form's ten statements goes with the
    overall rating: question, responses, agreement (mean, 1 to 5), correlation,
    and weight, the coefficient in the least-squares fit of the rating on all
    ten agreements.

    Only responses with a valid rating and ten valid answers count. One
    aggregation gives the sums of products; the eleven equations of the fit are
    solved exactly, as all sums are whole numbers.
    """
    questions = UI_QUESTIONS + FEATURE_QUESTIONS
    steps = F.create_map(*(F.lit(x) for pair in zip(LIKERT, range(1, 6)) for x in pair))
    rows = df.select(rating_digits().alias("rating"), *(F.try_element_at(steps, F.col(q)).cast("long").alias(q) for q in questions)).dropna()
    names = ["one", *questions, "rating"]
    rows = rows.withColumn("one", F.lit(1).cast("long"))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = rows.agg(*(F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0)).alias(f"{a}*{b}") for a, b in pairs)).first()
    total = {pair: sums[f"{pair[0]}*{pair[1]}"] for pair in pairs}
    total |= {(b, a): v for (a, b), v in total.items()}
    n = total["one", "one"]
    fit = _solved([[total[a, b] for b in names] for a in names[:-1]])

    def spread(a: str, b: str) -> int:
        return n * total[a, b] - total["one", a] * total["one", b]

    out = []
    for k, q in enumerate(questions, 1):
        varies = spread(q, q) * spread("rating", "rating")
        out.append((q, n, total["one", q] / n if n else None, spread(q, "rating") / math.sqrt(varies) if varies else None,
                    float(fit[k]) if fit else None))
    return df.sparkSession.createDataFrame(out, "question string, responses long, agreement double, correlation double, weight double")


def _solved(equations: list[list[int]]) -> list[Fraction] | None:
    """The only solution of linear equations (coefficients, then the right
    side), None if there is not exactly one."""
    rows = [[Fraction(x) for x in r] for r in equations]
    for k in range(len(rows)):
        pivot = next((r for r in range(k, len(rows)) if rows[r][k]), None)
        if pivot is None:
            return None
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(len(rows)):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [r[-1] for r in rows]
