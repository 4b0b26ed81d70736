"""Personal data in text, found by patterns and by labelers that learn whom to trust.

E-mail addresses, IP addresses, payment cards and phone numbers follow patterns
that can be checked. Other long numbers and names can not: a number may be a
phone number or a serial number. For those, small labelers look at the form, at
lists of known names and prefixes, and at the words before and after; each says
personal, not personal, or nothing. Expectation-maximisation estimates from all
spans of the corpus how reliable each labeler is. The labels weighed so train a
classifier on the form and surroundings of spans, which decides.

Only DataFrame and SQL functions touch rows. The driver sees one row per
combination of votes and per value of a feature; both are few whatever the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.shared import Scratch

# Patterns of the checked kinds, written so that no text makes them try again
# and again: a run is taken whole, and a search starts only where one may begin.
LOCAL = "[A-Za-z0-9._%+-]"
CHECKED = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FIRST_NAMES = (
    "Alexander Andrea Anna Antoine Barbara Carlos Carmen Charles Charlotte Christian Christine Claire Claudia Daniel David "
    "Elena Elizabeth Emma Fatima Francisco Frank Hans Helen Isabelle James Javier Jean Jennifer John Jose Juan Julia Karen "
    "Katharina Laura Linda Lucia Manuel Maria Marie Martin Mary Michael Miguel Mohammed Monika Nicolas Patricia Paul Peter "
    "Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Susanne Thomas William Wolfgang").split()
NAME = r"\p{Lu}[\p{L}'-]++"
OPEN = {
    "number": r"(?<![0-9A-Za-z])[(]?[0-9](?:[\x20().,:/-]{0,2}[0-9])++",
    "name": rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:{'|'.join(FIRST_NAMES)})\x20{NAME}|(?<!\p{{L}})(?:Mrs?|Ms|Dr|Herr|Frau|Mme|Sra?)\.?\x20{NAME}",
}
KINDS = (*CHECKED, *OPEN)
LEAST_DIGITS = 7  # of an open number
# What a text must hold for a pattern to be worth trying.
NEEDS = {"email": "contains(text, '@')", "phone": "contains(text, '+')", "name": r"text rlike '\\p{Lu}\\p{Ll}'"}

VALID = {
    "email": "true",
    "ip": r"value rlike '^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\\.|$)){4}$'",
    "card": "length(digits) between 12 and 19 and luhn_check(digits)",
    "phone": "length(digits) between 9 and 15",
}

# Labelers: 1 personal, 0 not personal, NULL no opinion.
CUES = "tel|telephone|phone|fax|mobile|cell|call|whatsapp|card|visa|account|iban|passport|ssn|contact|name|dear|telefon|handy|teléfono|tél"
OTHER_CUES = "version|isbn|issn|page|pages|figure|chapter|volume|article|section|year|order|invoice|serial|total|price|eur|usd|no|nr"
LABELERS = {
    "form": r"""case when kind in ('email', 'ip', 'phone') then 1
        when value rlike '^[(]?[0-9]{3}[)]?[ .-][0-9]{3}[ .-][0-9]{4}$' or value rlike '^0[0-9]{1,4}[ /-][0-9 -]{5,}$' then 1
        when value rlike '^[0-9]{3}-[0-9]{2}-[0-9]{4}$' or value rlike '^[0-9]{4}([ -]?)[0-9]{4}\\1[0-9]{4}\\1[0-9]{4}$' then 1
        when value rlike '^[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}' or value rlike '^[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}' then 0
        when value rlike '[,:]' then 0 end""",
    "checksum": "case when length(digits) between 12 and 19 then int(luhn_check(digits)) end",
    "list": r"""case when kind = 'name' then int(value rlike '^[\\p{L}]{4,}' )
        when length(digits) = 16 and digits rlike '^(4|5[1-5]|2[2-7]|6011|65)' or length(digits) = 15 and digits rlike '^3[47]' then 1
        when length(digits) = 13 and digits rlike '^97[89]' then 0 end""",
    "cue": rf"case when before rlike '(?i)(?<!\\p{{L}})({CUES})[^\\p{{L}}]*$' then 1 end",
    "other_cue": rf"case when before rlike '(?i)(?<!\\p{{L}})({OTHER_CUES})[^\\p{{L}}]*$' then 0 end",
    "unit": r"case when after rlike '^ ?(%|€|[$]|°|(km|kg|mm|cm|px|ms|kb|mb|gb)(?!\\p{L}))' or before rlike '[$€£#=] ?$' then 0 end",
}
FEATURES = {
    "digits": "concat(kind = 'name', ':', least(length(digits), 20))",
    "joints": "array_join(array_sort(array_distinct(split(regexp_replace(value, '[\\\\p{L}0-9]', ''), ''))), '')",
    "start": "left(digits, 1)",
    "before": r"case when before rlike '\\p{L}[.:]? ?$' then 'word' when before = '' then 'edge' else 'other' end",
    "after": r"case when after rlike '^[.,;]? ?\\p{L}' then 'word' when after = '' then 'edge' else 'other' end",
    "cue": "case when cue = 1 then 'cue' when other_cue = 0 or unit = 0 then 'other' else 'none' end",
}


def _scan(docs: DataFrame) -> DataFrame:
    """Each text's matches of every pattern with what lies between them, so a
    match's place is the length of all before it."""
    rows = docs
    for kind, pattern in (CHECKED | OPEN).items():
        tried = F.when(F.expr(NEEDS.get(kind, "text rlike '[0-9]'")), F.col("text"))
        rows = rows.withColumn(f"{kind}_hits", F.regexp_extract_all(tried, F.lit(pattern), F.lit(0)))
        rows = rows.withColumn(f"{kind}_gaps", F.when(F.size(f"{kind}_hits") > 0, F.split("text", pattern, -1)))
    found = [F.struct(F.lit(kind).alias("kind"), F.transform(
        F.arrays_zip(F.col(f"{kind}_hits").alias("value"), F.col(f"{kind}_gaps").alias("gap"),
                     F.slice(f"{kind}_gaps", 2, F.size(f"{kind}_hits")).alias("next")),
        lambda x: F.struct(x.value.alias("value"), F.length(x.gap).alias("gap"), F.right(x.gap, F.lit(24)).alias("before"),
                           F.left(x.next, F.lit(8)).alias("after"))).alias("hits")) for kind in KINDS]
    return rows.select("row", "id", F.filter(F.array(*found), lambda f: F.size(f.hits) > 0).alias("found"))


def _spans(scanned: DataFrame) -> DataFrame:
    """One row per match with its place, digits, surroundings and votes. Of
    open kinds only those are taken that touch no checked span."""
    hits = (scanned.select("row", F.inline("found")).select("row", "kind", F.posexplode("hits").alias("n", "hit"))
            .select("row", "kind", "n", "hit.*").where("value is not null"))
    along = Window.partitionBy("row", "kind").orderBy("n")
    end = F.sum(F.col("gap") + F.length("value")).over(along)
    placed = hits.select("row", "kind", "value", "before", "after", (end - F.length("value")).alias("start"), end.alias("end"),
                         F.regexp_replace("value", "[^0-9]", "").alias("digits"))
    valid = " ".join(f"when '{kind}' then {rule}" for kind, rule in VALID.items())
    placed = placed.withColumn("checked", F.expr(f"case kind {valid} else false end"))
    enough = F.col("checked") | F.expr(f"kind = 'name' or kind = 'number' and length(digits) >= {LEAST_DIGITS}")
    by_row = Window.partitionBy("row")
    reach = F.max(F.when(F.col("checked"), F.col("end"))).over(by_row.orderBy("start"))
    following = F.min(F.when(F.col("checked"), F.col("start"))).over(by_row.orderBy(F.desc("start")))
    apart = placed.where(enough).withColumns({"reach": reach, "following": following}).where(
        F.expr("checked or coalesce(reach, 0) <= start and coalesce(following, end) >= end"))
    return apart.drop("reach", "following").withColumns({name: F.expr(vote).cast("int") for name, vote in LABELERS.items()})


def estimate_reliabilities(patterns: list[tuple[tuple, bool, int]], tolerance: float = 1e-6) -> tuple[float, dict]:
    """Expectation-maximisation over combinations of votes.

    ``patterns`` are (votes, known to be personal, number of spans). Returns the
    log odds of a span without votes being looked at, and for every labeler and
    vote (1, 0, None) the log odds that it adds. Labelers are taken to err
    independently; the known spans keep the two classes from changing places.
    """
    belief = [1.0 if known else (0.5 + votes.count(1)) / (1 + votes.count(1) + votes.count(0)) for votes, known, _ in patterns]
    while True:
        yes = sum(b * n for b, (_, _, n) in zip(belief, patterns))
        no = sum(n for _, _, n in patterns) - yes
        prior, weight = math.log((yes + 1) / (no + 1)), {}
        for k in range(len(LABELERS)):
            for vote in (1, 0, None):
                y = sum(b * n for b, (votes, _, n) in zip(belief, patterns) if votes[k] == vote)
                every = sum(n for votes, _, n in patterns if votes[k] == vote)
                weight[k, vote] = math.log((y + 1) / (yes + 3)) - math.log((every - y + 1) / (no + 3))
        fresh = [1.0 if known else _probability(prior + sum(weight[k, v] for k, v in enumerate(votes))) for votes, known, _ in patterns]
        if max((abs(a - b) for a, b in zip(belief, fresh)), default=0) < tolerance:
            return prior, weight
        belief = fresh


def _probability(log_odds: float) -> float:
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, log_odds))))


def _classifier(spans: DataFrame) -> Column:
    """Log odds that a span is personal, learned from the votes on all spans."""
    votes = list(LABELERS)
    patterns = [(tuple(r[v] for v in votes), r.checked, r["count"]) for r in spans.groupBy(*votes, "checked").count().collect()]
    prior, weight = estimate_reliabilities(patterns)
    odds = " + ".join([f"{prior!r}D", *(f"case {v} when 1 then {weight[k, 1]!r}D when 0 then {weight[k, 0]!r}D else {weight[k, None]!r}D end"
                                       for k, v in enumerate(votes))])
    belief = F.when(F.col("checked"), 1.0).otherwise(F.expr(f"1 / (1 + exp(-({odds})))"))
    values = F.array(*(F.struct(F.lit(f).alias("feature"), F.expr(e).alias("value")) for f, e in FEATURES.items()))
    seen = spans.select(belief.alias("yes"), F.inline(values)).groupBy("feature", "value").agg(
        F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no")).collect()
    yes, no = (sum(r[c] for r in seen if r.feature == "start") for c in ("yes", "no"))
    out = F.lit(math.log((yes + 1) / (no + 1)))
    for feature, expression in FEATURES.items():
        mine = [r for r in seen if r.feature == feature and r["value"] is not None]
        table = [F.lit(x) for r in mine for x in (r["value"], math.log((r.yes + 1) / (yes + len(mine))) - math.log((r.no + 1) / (no + len(mine))))]
        if table:
            out += F.coalesce(F.try_element_at(F.create_map(*table), F.expr(expression)), F.lit(0.0))
    return out


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: ``id, findings``, one row per input row.

    ``findings`` is an array, by start and kind, of ``start, end`` (code points,
    end exclusive), ``kind`` and ``checked``. Checked ones (email, ip, card,
    phone) follow their pattern and its checksum or lengths; matches of one kind
    never overlap. Others (number, name) touch none of them and are those that
    the classifier takes for personal. Values are never returned. A null or
    empty text has no findings; repeated ids are documents of their own. Other
    columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "personal")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scanned = scratch.keep(_scan(texts))
    spans = scratch.keep(_spans(scanned.where(F.size("found") > 0)))
    chosen = spans.where(F.col("checked") | (_classifier(spans) > 0))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    finding = F.struct("start", rank.alias("rank"), "end", "kind", "checked")
    findings = chosen.groupBy("row").agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    none = F.array().cast(findings.schema["findings"].dataType)
    every = scanned.select("row", "id").join(findings, "row", "left").select("id", F.coalesce("findings", none).alias("findings"))
    return scratch.result(every.withColumn("findings", F.transform("findings", lambda f: f.dropFields("rank"))))
