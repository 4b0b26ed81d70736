"""Corpus operators on small rows made up for these tests, odd ones included."""

import base64
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from vitrine.llm import (backoff_scores, capture_archive, decontaminate, host_trust, jaccard_join, language_id,
                         main_text, quality_rules, secret_scan, source_mix)

SCHEMA = "doc_id long, text string, source string, id string, findings string"


def table(spark, texts, sources=None):
    """Documents with two more columns whose names the operators use themselves."""
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", "y") for i, (t, s) in enumerate(zip(texts, sources, strict=True))], SCHEMA)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(n=60):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(400)] + ["É", "é", "The", "the"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.choice((1, 2, 3, 40, 90)))) for _ in range(n)]
    for t in texts[:12]:
        part = t.split()
        part[draw.randrange(len(part))] = "changed"
        texts += [t, t.upper(), " ".join(part)]
    return [*texts, None, "", " \n\t", "one", "one", "word " * 5000]


def test_jaccard_join_equals_all_pairs(spark):
    texts = made_up_texts()
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", fold(t))
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_texts(table(spark, texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_ngrams_are_counted_in_small_batches(spark, monkeypatch):
    def large_batches(size):
        def run(batches):
            for batch in batches:
                counts = np.full(jaccard_join.SLICES, int(batch.nbytes > 5_000_000)).repeat(16384).reshape(jaccard_join.SLICES, -1)
                yield pa.record_batch({"slice": pa.array(range(len(counts)), pa.int32()),
                                       "counts": pa.array([c.tobytes() for c in counts], pa.binary())})
        return run
    monkeypatch.setattr(jaccard_join, "_count_shingles", large_batches)
    docs = spark.range(0, 1500, 1, 1).selectExpr("repeat('some words ', 1000) as text")
    assert not jaccard_join.rarity_classes(docs, 3).any()


def test_secrets_by_owner_and_redaction(spark):
    # Credentials are made up for the test.
    live, copied = "password=b7db7aa4a5fc", "token: 'aaaabbbbcccc'"
    texts = [f"é {live} end", *[f"see {copied}"] * 5, None, "", "secret=abc"]
    found = secret_scan.scan_secrets(table(spark, texts, [f"s{k}" for k in range(9)]), repository=jaccard_join.F.col("doc_id"),
                                     owner=jaccard_join.F.col("source"))
    rows = {r["id"]: r["findings"] for r in found.collect()}
    assert [(f["start"], f["end"], f["kind"], f["live"]) for f in rows[0]] == [(2, 23, "assign", True)]
    assert [(f["owners"], f["live"]) for f in rows[1]] == [(5, False)]
    assert rows[6] == rows[7] == rows[8] == []
    docs = table(spark, texts).drop("findings")
    clean = docs.join(found.withColumnRenamed("id", "doc_id"), "doc_id").select(
        "doc_id", secret_scan.redacted(jaccard_join.F.col("text"), jaccard_join.F.col("findings")).alias("t"))
    assert {r["doc_id"]: r["t"] for r in clean.collect()} == dict(enumerate(["é <secret> end", *texts[1:]]))


def test_secrets_are_told_apart_by_both_counts_and_found_bare(spark):
    # Credentials are made up for the test.
    rows = [("password=hunter2000.", "a", 1), ("log in with hunter2000 today", "a", 2), ("nothing2000 here", "a", 3)]
    rows += [("token=copied4you", "b", k) for k in range(10, 40)]  # one owner: live in all its copies
    rows += [("secret=example99", "cd"[k % 2], k) for k in range(50, 61)] + [("say example99", "c", 70)]  # two owners, 12 places
    docs = spark.createDataFrame(rows, "text string, source string, doc_id long")
    found = secret_scan.scan_secrets(docs, repository=jaccard_join.F.col("doc_id"), owner=jaccard_join.F.col("source"))
    got = {r["id"]: [(f["kind"], f["start"], f["end"], f["owners"], f["repositories"], f["live"]) for f in r["findings"]] for r in found.collect()}
    assert got[1] == [("assign", 0, 20, 1, 2, True)] and got[2] == [("known", 12, 22, 1, 2, True)] and got[3] == got[70] == []
    assert all(got[k] == [("assign", 0, 16, 1, 30, True)] for k in range(10, 40))
    assert all(got[k] == [("assign", 0, 16, 2, 12, False)] for k in range(50, 61))


def test_url_rules_and_trust(spark):
    page = '<a href="https://bad.com/x">'
    rows = [(0, "HTTP://A.b.org/es/1?q#f", None), (1, None, None), (2, "no url", ""), (3, "http://bad.com/de/x", None),
            (4, "http://friend.net/", page), (5, "http://example.org", None), (6, "http://example.org/en/12", None)]
    got = {r["id"]: r for r in host_trust.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"),
        [("allow", "org/"), ("block", "example.org/en/1"), ("block", "com/de/")]).collect()}
    assert (got[0]["host"], got[0]["path"], got[0]["rule"], got[0]["verdict"]) == ("a.b.org", "/es/1", "org/", "allow")
    assert [(got[k]["host"], got[k]["rule"], got[k]["verdict"]) for k in (1, 2)] == [("", None, "allow")] * 2
    assert got[4]["verdict"] == "block" and got[5]["rule"] is None and got[6]["verdict"] == "block"


def test_text_measures(spark):
    texts = made_up_texts() + ["a b c a b c", "x x x x", "l\nl\n\nl #$", "a\x0bb"]
    got = {r["id"]: r for r in quality_rules.measure_texts(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        seen = {x for x in runs if runs.count(x) > 1} if len(runs) < 200 else set(runs)
        hit = {k + j for k, x in enumerate(runs) if x in seen for j in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(hit))


def test_archive_round_trip_and_look_up(spark):
    rows = [(k, f"http://h{k % 3}.org/{k % 5}", f"<p>{k % 7} é") for k in range(40)] + [(40, None, None), (41, "x\ny", ""), (42, "http://é.org/%20 a", "é\r\n\r\n")]
    archive = capture_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {int(r["id"]): r for r in archive.scan().collect()}
    first = {}
    for i, url, html in rows:
        body = (html or "").encode()
        assert got[i]["url"] == url and got[i]["payload_bytes"] == len(body)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert got[i]["refers_to"] == (str(first[body]) if body in first else None)
        first.setdefault(body, i)
    asked = spark.createDataFrame([("http://h1.org/1",), ("http://never.org/",)], "url string")
    assert {int(r["id"]) for r in archive.look_up(asked).collect()} == {1, 16, 31}


def test_archive_records_follow_the_format():
    member = capture_archive.record("7", "http://é.org/a b", b"<p>", None, "2026-06-01T12:00:00Z")
    head, http, body = zlib.decompress(member, 31).decode().split("\r\n\r\n", 2)
    version, *lines = head.split("\r\n")
    fields = dict(x.split(": ", 1) for x in lines)
    assert version == "WARC/1.1" and fields["WARC-Date"] == "2026-06-01T12:00:00Z"
    assert fields["WARC-Target-URI"] == "http://é.org/a%20b" and fields["WARC-Record-ID"] == "<urn:capture:7>"
    assert http.startswith("HTTP/1.1 200 ") and body == "<p>\r\n\r\n"
    assert int(fields["Content-Length"]) == len(f"{http}\r\n\r\n<p>")
    assert capture_archive.parse_record(member)["url"] == "http://é.org/a b"


def test_mix_meets_targets(spark):
    draw = random.Random(3)
    texts = ["w " * draw.randrange(1, 60) for _ in range(900)] + [None, ""]
    docs = table(spark, texts, [draw.choice(["a", "a", "b", "c", None]) for _ in texts])
    mixes = [sorted(map(tuple, source_mix.mix_sources(docs, block=b).collect()), key=lambda r: r[0]) for b in (100, 100)]
    assert mixes[0] == mixes[1]
    total = {}
    for _, source, size, _, target, _, taken in mixes[0]:
        assert taken <= 2 * size
        total.setdefault(source, [target, 0])[1] += taken
    assert all(abs(t - n) <= 60 for t, n in total.values())


def test_fluency_prefers_common_phrases(spark):
    texts = ["the cat sat on the mat"] * 5 + ["mat on cat the sat zebra", None, ""]
    got = {r["id"]: r for r in backoff_scores.score_texts(table(spark, texts)).collect()}
    assert got[0]["word_score"] > got[5]["word_score"] and got[6]["n_words"] == 0 and got[7]["word_score"] is None


def test_fluency_sees_two_words_of_context(spark):
    # Each pair of words is as common in both of the last texts.
    texts = ["p a b q"] * 5 + ["r b c s"] * 5 + ["a b q", "a b c"]
    got = {r["id"]: r["log_score"] for r in backoff_scores.score_texts(table(spark, texts)).collect()}
    assert got[10] > got[11] + 0.1


def test_fluency_is_the_same_however_ngrams_travel(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices("abcdefgh", k=draw.randrange(40))) for _ in range(60)] + [None, "", "a " * 3000]
    docs = table(spark, texts).union(table(spark, texts[:3]))  # some rows are repeated
    docs = docs.union(docs.limit(1).withColumn("doc_id", jaccard_join.F.lit(None).cast("long")))
    joined, sent = (sorted(backoff_scores.score_texts(docs, frequent=n).collect(), key=str) for n in (1, 1_000_000))
    assert len(joined) == 67 and [r[:2] for r in joined] == [r[:2] for r in sent]
    assert all(abs(a["log_score"] - b["log_score"]) < 1e-6 for a, b in zip(joined, sent, strict=True))
    assert backoff_scores.score_texts(docs.where("false")).count() == 0


def test_fluency_is_the_same_in_parts(spark, monkeypatch):
    draw = random.Random(5)
    docs = table(spark, [" ".join(draw.choices("abcdefgh", k=draw.randrange(40))) for _ in range(60)])
    for order in (1, 2, 3, 4):
        whole = sorted(backoff_scores.score_texts(docs, order=order).collect())
        for frequent in (100, 1_000_000):
            written = []
            with monkeypatch.context() as m:
                m.setattr(backoff_scores, "PART_WORDS", 300)
                m.setattr(backoff_scores.Scratch, "keep", lambda self, df, keep=backoff_scores.Scratch.keep: written.append(df) or keep(self, df))
                parts = sorted(backoff_scores.score_texts(docs, order=order, frequent=frequent).collect())
            assert len(written) > 5 and all(a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-6 for a, b in zip(whole, parts, strict=True))


def test_language_on_held_out_words(spark):
    # The two languages are made up: one of vowels and n, one of consonant groups.
    draw = random.Random(1)
    say = {"aa": "anoe", "bb": "rtsk"}
    text = lambda lang: " ".join("".join(draw.choice(say[lang]) for _ in range(5)) for _ in range(30))
    docs = spark.createDataFrame([(k, text(x), x) for k, x in enumerate(["aa", "bb"] * 20)], "doc_id long, text string, lang string")
    pieces = ["▁", *"anoertsk", "an", "rt", "▁a", "sk"]
    model = language_id.train(docs, pieces=pieces)
    asked = table(spark, [text("aa"), text("bb"), None, "12 !", "a" * 5000])
    got = {r["id"]: (r["language"], r["score"]) for r in language_id.identify_languages(asked, model).collect()}
    assert [got[k][0] for k in range(5)] == ["aa", "bb", "und", "und", "aa"] and got[2][1] == 0
    # Kept columns come back, but only the text goes to Python, and once.
    known = language_id.identify_languages(asked, model, keep=asked.columns).where("language <> 'und'")
    assert sorted(r["row"]["doc_id"] for r in known.collect()) == [0, 1, 4]
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"ArrowEvalPython \[run\(text#\d+\)", plan)) == 1 and plan.count("run(") == 1


def test_benchmark_windows(spark):
    item = " ".join(f"q{k}" for k in range(20))
    docs = table(spark, [f"x {item.upper()} y", " ".join(item.split()[:12]), " ".join(item.split()[3:16]), None, "B b", ""])
    items = spark.createDataFrame([(7, item), (7, item), (8, "b"), (9, None)], "item_id long, text string")
    got = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.benchmark_overlap(docs, items).collect()}
    assert got == {0: (22, 20, ["7"]), 1: (12, 0, []), 2: (13, 13, ["7"]), 3: (0, 0, []), 4: (2, 2, ["8"]), 5: (0, 0, [])}


def test_benchmark_windows_in_repeated_and_unnamed_rows(spark):
    item = " ".join(f"q{k}" for k in range(20))
    docs = spark.createDataFrame([(1, item), (1, item), (1, "other words"), (None, item), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = decontaminate.benchmark_overlap(docs, items).collect()
    assert sorted((r["id"] or 0, r["n_words"], r["n_hit"]) for r in got) == [(0, 0, 0), (0, 20, 20), (1, 2, 0), (1, 20, 20), (1, 20, 20)]


@pytest.mark.parametrize("html, text", [
    ("<nav><a href=/>Home</a></nav><article><h1>T</h1><p>Long &amp; good\n text of the page.<p>No.</article><footer>c</footer>",
     "T\nLong & good text of the page.\nNo."),
    ("<body><div class='sidebar'>links</div><div><p>" + "word " * 50 + "</p></div><div id=comments><p>nice</div>", ("word " * 50).strip()),
    ("", ""), ("<script>x</script>", ""), ("plain", "plain")])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


PARAGRAPH = "Several plain sentences about one matter, long enough to count as text of the page."


def blocks(*texts):
    return "".join(f"<p>{t}</p>" for t in texts)


@pytest.mark.parametrize("page, text", [
    # Sections of unequal length, one with a very long paragraph.
    (f"<article><h1>Title</h1><section>{blocks(*[PARAGRAPH] * 4)}</section><section>{blocks(*[PARAGRAPH] * 2)}</section></article>",
     ["Title", *[PARAGRAPH] * 6]),
    (f"<div><h1>Title</h1><div>{blocks(PARAGRAPH * 90)}</div><div>{blocks(*[PARAGRAPH] * 2)}</div></div>",
     ["Title", PARAGRAPH * 90, PARAGRAPH, PARAGRAPH]),
    (f"<table><tr><td>{blocks(*[PARAGRAPH] * 5)}<td>{blocks(PARAGRAPH)}</table>", [PARAGRAPH] * 6),
    # Wrappers of the whole page.
    (f"<div class='site has-sidebar'>{blocks(PARAGRAPH)}<div class=sidebar>{blocks('More')}</div></div>", [PARAGRAPH]),
    (f"<div class='layout sidebar'><h1>Title</h1>{blocks(PARAGRAPH)}<div id=comments>{blocks(*[PARAGRAPH] * 3)}</div></div>",
     ["Title", PARAGRAPH]),
    (f"<form><div class=cookies>{blocks(PARAGRAPH)}</div><article>{blocks(*[PARAGRAPH] * 3)}</article></form>", [PARAGRAPH] * 3),
    # Ids made from headings, and formulas.
    (f"<article><h2 id=social-impact>Social impact</h2>{blocks(PARAGRAPH)}<section id=related-work><h2>Related work</h2>"
     f"{blocks(PARAGRAPH)}</section></article>", ["Social impact", PARAGRAPH, "Related work", PARAGRAPH]),
    (f"<article><p>{PARAGRAPH} <math><mi>x</mi><mo>=</mo><mn>1</mn></math></article>", [f"{PARAGRAPH} x=1"]),
    (f"<div><h2><span id=Related_work>Related work</span></h2><p>{PARAGRAPH} <span class=share>Send</span></div>", ["Related work", PARAGRAPH])])
def test_main_text_is_whole(page, text):
    links = "".join(f"<li><a href=/{k}>Part {k}</a>" for k in range(6))
    assert main_text.main_text(f"<body><nav>{links}</nav><ul>{links}</ul>{page}<footer>End</footer>").split("\n") == text


DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def test_groups_of_near_copies_equal_all_pairs(spark):
    """Groups around one text with one to four words changed: some pairs reach the
    threshold, others stay just below it and are linked over others or not at all."""
    draw = random.Random(11)
    texts = []
    for group in range(4):
        base = [f"g{group}w{k}" for k in range(90)]
        for _ in range(70):
            part = base.copy()
            for _ in range(draw.choice((1, 1, 2, 2, 3, 4)) + (group == 3)):
                part[draw.randrange(len(part))] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(part))
    sets = [{tuple(w[k:k + 3]) for k in range(len(w) - 2)} for w in map(str.split, texts)]
    root = list(range(len(texts)))

    def top(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, x in enumerate(sets):
        for b in range(a):
            if 100 * len(x & sets[b]) >= 90 * len(x | sets[b]):
                u, v = sorted((top(a), top(b)))
                root[v] = u
    got = {r["id"]: r["component_id"] for r in jaccard_join.similar_texts(table(spark, texts)).collect()}
    assert got == {i: top(i) for i in range(len(texts))}
    assert 4 < len(set(got.values())) < len(texts)


def test_main_text_of_pages_with_omitted_tags_and_deep_nesting():
    article = f"<article><h1>Title</h1><p>{'Long sentence of the story. ' * 5}<p>{'Another one follows here. ' * 5}</article>"
    story = "\n".join(["Title", ("Long sentence of the story. " * 5).strip(), ("Another one follows here. " * 5).strip()])
    for start in ("<html><head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>", "<title>T</title>",
                  "<html><head><title>T</title><style>p{}</style></head><body>"):
        assert main_text.main_text(start + article) == story
    deep = "<div>" * 20_000 + article + "<li>x</li>" * 2_000 + "</span></b></section>" * 20_000
    assert main_text.main_text(deep).startswith(story)


def test_numbers_are_no_letters():
    assert language_id.LETTERS.findall("½ ² ٣ x2 É_a") == ["x", "É", "a"]


def test_trust_reaches_distant_hosts(spark):
    """A made-up chain of hosts with a loop at its end, against plain iteration."""
    import numpy as np

    names = [f"h{k}" for k in range(15)]
    links = [(k, k + 1, 1) for k in range(14)] + [(14, 12, 3), (3, 0, 2)]
    part, back = np.zeros((15, 15)), np.zeros((15, 15))
    for a, b, n in links:
        part[b, a] = n / sum(x[2] for x in links if x[0] == a)
        back[a, b] = n / sum(x[2] for x in links if x[1] == b)
    trusted, blocked = np.eye(15)[0], np.eye(15)[13] * 0.5
    trust, distrust = (np.linalg.solve(np.eye(15) - 0.85 * m, 0.15 * seed) for m, seed in ((part, trusted), (back, blocked)))
    found = host_trust.spread_trust(
        spark.createDataFrame([(names[a], names[b], n) for a, b, n in links], "source string, target string, links long"),
        spark.createDataFrame([("h0", 1.0, 0.0), ("h13", 0.0, 0.5)], "host string, trusted double, blocked double"),
        host_trust.Scratch(spark, "trust"))
    got = {r["host"]: (r["trust"], r["distrust"]) for r in found.collect()}
    assert got == {h: pytest.approx((trust[k], distrust[k]), abs=1e-3) for k, h in enumerate(names)}
    assert got["h14"][0] > 0.01 and got["h0"][1] > 0


def test_no_rules_without_labelled_texts(spark):
    measures = quality_rules.measure_texts(table(spark, ["a b", None]))
    assert quality_rules.learn_rules(measures.withColumn("good", jaccard_join.F.lit(None).cast("int"))) == []


def test_written_tables_leave_no_shuffle_files(spark):
    import time

    from pyspark.sql import functions as F

    from vitrine.llm.shared import Scratch

    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(k).getName() for k in range(files.size())) if name.startswith("shuffle_")}

    before = shuffled()
    kept = Scratch(spark, "test").keep(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.time() + 10
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert kept.count() == 7


def test_tables_are_written_in_small_arrow_batches(spark):
    import pyarrow as pa
    from pyspark.sql import functions as F

    from vitrine.llm.shared import Scratch

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(0, 6000, 1, 1).select(F.repeat(F.lit("word "), 600).alias("text"))  # 18 MB in one partition
    found = [r["bytes"] for r in Scratch(spark, "test").keep(texts.mapInArrow(sizes, "bytes long")).collect()]
    assert sum(found) > 18_000_000 and max(found) < 5_000_000
    assert spark.conf.get(setting) == before
