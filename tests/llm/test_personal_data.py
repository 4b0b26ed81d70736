"""Personal data on small rows; all numbers, names and addresses are made up."""

import random
import re

from vitrine.llm.personal_data import CHECKED, estimate_reliabilities, find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def by_definition(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or "", re.A):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255, "phone": 9 <= len(digits) <= 15,
                    "card": 12 <= len(digits) <= 19 and luhn(digits)}[kind]:
                out.append((m.start(), rank, m.end(), kind))
    return [(s, e, kind) for s, _, e, kind in sorted(out)]


def test_checked_kinds_equal_their_definition(spark):
    draw = random.Random(1)
    parts = ["a.b", "@", "@c-d.e", ".", " ", "-", "+", "+49 (0)30 1234567", "10.0.0.1", "256.1.1.1", "4111 1111 1111 1111", "4111111111111112",
             "12", "7", "é", "\U0001F600", "x", "%", "..", "(", ")", "1.2.3.4.5.6.7.8", "a@b.c_x@d.e", "\n", "+1234567890"]
    texts = ["".join(draw.choices(parts, k=draw.choice((2, 5, 12, 40)))) for _ in range(1500)]
    texts += [None, "", "9" * 60_000, "a" * 60_000, "1 " * 30_000, "a@" + "b." * 20_000 + "c", "+1" + " " * 50_000, "1.1.1.1 " * 3000]
    docs = spark.createDataFrame([(i // 2, t, "r", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, kind int")
    got = sorted((r.id, [(f.start, f.end, f.kind) for f in r.findings if f.checked]) for r in find_personal_data(docs).collect())
    assert got == sorted((i // 2, by_definition(t)) for i, t in enumerate(texts))
    assert list(PATTERNS) == list(CHECKED)


def test_votes_of_reliable_labelers_decide(spark):
    draw = random.Random(2)

    def digits(n):
        return "".join(draw.choices("123456789", k=n))

    personal = [f"please call {digits(3)}-{digits(3)}-{digits(4)} now" for _ in range(60)]
    other = [f"see order {digits(2)}:{digits(8)} km today" for _ in range(60)]
    mixed = personal + other + [f"mail me@home.example or ask {digits(3)}-{digits(3)}-{digits(4)}, thanks"]
    docs = spark.createDataFrame(list(enumerate(mixed)), "doc_id long, text string")
    got = {r.id: [mixed[r.id][f.start:f.end] for f in r.findings if not f.checked] for r in find_personal_data(docs).collect()}
    assert all(re.fullmatch(r"[0-9]{3}-[0-9]{3}-[0-9]{4}", got[i][0]) for i in (*range(60), 120))
    assert not any(got[i] for i in range(60, 120))
    assert find_personal_data(docs.where("false")).collect() == []


def test_reliabilities_follow_agreement():
    # The first two labelers agree; the third contradicts both as often as not.
    patterns = [((1, 1, 1, None, None, None), False, 50), ((1, 1, 0, None, None, None), False, 50),
                ((0, 0, 1, None, None, None), False, 50), ((0, 0, 0, None, None, None), False, 50), ((1, 1, 1, None, None, None), True, 5)]
    _, weight = estimate_reliabilities(patterns)
    assert weight[0, 1] > 2 > abs(weight[2, 1]) and weight[0, 0] < -2
    assert estimate_reliabilities([])[0] == 0
