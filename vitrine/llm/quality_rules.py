"""Text quality by a learned decision list.

Column expressions measure each text. From the measures of labelled texts,
sequential covering learns an ordered list of rules, each a conjunction of
thresholds such as ``symbol_share > 0.12 and n_words <= 80``: a rule is grown
by the threshold that separates best among the texts still uncovered, pruned
on texts held back, and its texts are set aside before the next rule. The
list becomes one CASE expression, so applying it is a plain projection.

Only DataFrame functions are used; the driver sees counts per rule, measure
and threshold, never texts or rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = {
    "n_words": "n_words",
    "mean_word": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "stop_share": "n_short_words / greatest(n_words, 1)",
}
THRESHOLDS = 24
Condition = tuple[str, str, float]


def _without(text: Column, characters: str, put: str = "") -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(put))
    return text


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every text, one row per input row; a null text has zeros.

    ``n_words`` (runs of other than white space), ``word_chars``, ``n_symbols``
    (of SYMBOLS), ``n_lines`` with a word, ``n_dup_lines`` equal to an earlier
    line, ``n_distinct_words``, ``n_short_words`` (up to three characters) and
    ``n_repeat_words`` (in three-word windows found twice or more).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    flat = docs.select(F.col(id_col).alias("id"), text.alias("text"), _without(text, SPACES, " ").alias("flat"))
    line = F.filter(F.split("text", "\n"), lambda x: F.length(_without(x, " " + SPACES)) > 0)
    split = flat.select(
        "id", F.array_remove(F.split("flat", " "), "").alias("words"), line.alias("lines"),
        F.length(F.replace("flat", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"))
    windows = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(1), F.size("words") - 2),
        lambda i: F.xxhash64(F.element_at("words", i), F.element_at("words", i + 1), F.element_at("words", i + 2)))
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = split.select(
        "id", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"), windows.alias("windows"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.size(F.filter("words", lambda w: F.length(w) <= 3)).cast("long").alias("n_short_words"))
    # Windows in order of hash and place: equal ones are neighbours.
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn("windows", F.when(some, F.sort_array(F.transform("windows", lambda h, i: F.struct(
        h.alias("h"), i.alias("i"))))))
    twice = F.sort_array(F.transform(F.filter("windows", lambda w, i: (
        (F.get("windows", i - 1)["h"].eqNullSafe(w.h)) | (F.get("windows", i + 1)["h"].eqNullSafe(w.h)))), lambda w: w.i))
    # Each window adds the words that the one before it does not reach.
    covered = F.aggregate(twice, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, i: F.struct(
        (s.n + F.least(F.lit(3), i - s.last)).alias("n"), i.alias("last")), lambda s: s.n)
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows")


@dataclass(frozen=True)
class Rule:
    """All conditions hold -> the texts are good or bad."""

    conditions: tuple[Condition, ...]
    good: bool

    def sql(self) -> str:
        return " and ".join(f"({MEASURES[m]}) {op} {value!r}D" for m, op, value in self.conditions) or "true"


def verdict(rules: list[Rule]) -> Column:
    """The first rule that fits decides; a text that none fits is good."""
    parts = " ".join(f"when {r.sql()} then {str(r.good).lower()}" for r in rules)
    return F.expr(f"case {parts} else true end") if rules else F.lit(True)


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information gained on the bad texts that a narrower rule still covers."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(labelled: DataFrame, label_col: str = "good", max_rules: int = 6, max_conditions: int = 3,
                min_precision: float = 0.9, min_bad: int = 5) -> list[Rule]:
    """Rules that find bad texts, from measures and a 0/1 label per row.

    Two thirds of the rows, by hash of id, grow the rules; the others prune
    them and must confirm ``min_precision``. Rows without a label are left
    out. Without bad texts the list is empty. ``labelled`` is read many times,
    so it should be a written table.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        "id", *(F.expr(e).cast("double").alias(m) for m, e in MEASURES.items()), (F.col(label_col) == 0).alias("bad"))
    rows = rows.withColumn("grow", F.expr("pmod(xxhash64(id), 3) > 0"))
    levels = [k / THRESHOLDS for k in range(1, THRESHOLDS)]
    cuts = rows.agg(*(F.percentile_approx(m, levels, 2000).alias(m) for m in MEASURES)).first()
    bad_cuts = rows.where("bad").agg(*(F.percentile_approx(m, levels, 2000).alias(m) for m in MEASURES)).first()
    values = {m: sorted({*(cuts[m] or ()), *(bad_cuts[m] or ())}) for m in MEASURES}
    if not any(values.values()):  # no labelled row
        return []
    rules: list[Rule] = []

    def holds(conditions) -> Column:
        return F.expr(" and ".join(f"{m} {op} {v!r}D" for m, op, v in conditions) or "true")

    uncovered = rows
    while len(rules) < max_rules:
        conditions: list[Condition] = []
        total = None
        while len(conditions) < max_conditions:
            # One pass counts good and bad texts between neighbouring thresholds of every measure.
            slots = F.array(*(F.struct(F.lit(m).alias("measure"), F.expr(
                f"size(filter(array({', '.join(f'{v!r}D' for v in values[m])}), v -> v < {m}))").alias("slot"))
                for m in MEASURES if values[m]))
            counts = (uncovered.where("grow").where(holds(conditions)).select("bad", F.inline(slots))
                      .groupBy("measure", "slot").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect())
            table: dict[str, dict[int, tuple[int, int]]] = {}
            for r in counts:
                table.setdefault(r["measure"], {})[r["slot"]] = (r["bad"], r["good"])
            if not table:
                break
            total = tuple(map(sum, zip(*next(iter(table.values())).values(), strict=True)))
            if total[0] < min_bad or not total[1]:
                break
            best, choice = 1e-9, None
            for m in sorted(table):
                bad = good = 0
                for slot, value in enumerate(values[m]):
                    b, g = table[m].get(slot, (0, 0))
                    bad, good = bad + b, good + g
                    for op, x, y in (("<=", bad, good), (">", total[0] - bad, total[1] - good)):
                        if x >= min_bad and (gain := _gain(x, y, *total)) > best:
                            best, choice = gain, (m, op, value)
            if not choice:
                break
            conditions.append(choice)
        if not conditions:
            break
        # Keep the shortest beginning that the texts held back confirm best.
        checks = [holds(conditions[:k]) for k in range(1, len(conditions) + 1)]
        seen = uncovered.where("not grow").agg(
            *(F.count_if(c & F.col("bad")).alias(f"b{k}") for k, c in enumerate(checks)),
            *(F.count_if(c & ~F.col("bad")).alias(f"g{k}") for k, c in enumerate(checks))).first()
        worth = [(seen[f"b{k}"] + 1) / (seen[f"b{k}"] + seen[f"g{k}"] + 2) for k in range(len(checks))]
        k = max(range(len(checks)), key=lambda k: (round(worth[k], 3), -k))
        if worth[k] < min_precision:
            break
        rules.append(Rule(tuple(conditions[:k + 1]), False))
        uncovered = uncovered.where(~holds(conditions[:k + 1]))
    return rules
