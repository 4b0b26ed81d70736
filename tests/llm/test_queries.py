"""The ready-made corpus runs against plain Python versions of what they return.
Documents, benchmark items and credentials are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from vitrine.llm import queries


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_documents():
    draw = random.Random(21)
    words = [f"w{k}" for k in range(60)] + ["É", "The", "a-b", "x.y,z"]
    items = [" ".join(draw.choices(words, k=k)) for k in (40, 20, 13, 5, 1)] + [None, "", "w1 " * 14]
    secrets = ['token = "abc123"', "PASSWORD:hunter2!", "api-key=none", "secret=short", "AKIA" + "B7" * 9, "AKIA123", "0a" * 12, "0a" * 11,
               "apikey='Zz9/+=.-_'", "passwd==x", "token= é"]
    texts = []
    for k in range(120):
        parts = draw.choices(words, k=draw.choice((1, 10, 60, 200)))
        if k % 3 == 0:
            item = (items[k % 5] or "").upper().split()
            at = draw.randrange(len(parts))
            parts[at:at] = item[draw.randrange(3):]
        for _ in range(k % 4):
            parts.insert(draw.randrange(len(parts) + 1), draw.choice(secrets))
        texts.append(" ".join(parts))
    texts += [texts[5], None, "", "\n", "w1 " * 20_000]
    sources = ["b", "a", "é", None, "c", "a"]
    return [(k, t, "en", sources[k % 6]) for k, t in enumerate(texts)], list(enumerate(items)) + [(0, items[0]), (99, items[1])]


@pytest.fixture(scope="module")
def folder(spark):
    import tempfile

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs, items = made_up_documents()
    spark.createDataFrame([(*d, "odd", 1) for d in docs], "doc_id long, text string, lang string, source string, kind string, size int").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_secrets_equal_their_definition(spark, folder):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    got = {r.doc_id: r for r in queries.document_secrets(spark, folder).collect()}
    docs, _ = made_up_documents()
    assert len(got) == len(docs)
    for doc_id, text, *_ in docs:
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        spans = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(found)]
        r = got[doc_id]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for _, k, _ in found) for kind in range(3))
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(",")) | {""}


def test_benchmark_passages_equal_a_search_of_all_windows(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))

    docs, items = made_up_documents()
    windows = {}
    for item_id, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    got = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_passages(spark, folder).collect()}
    for doc_id, text, *_ in docs:
        w, hit, held = words(text), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    held |= found
        ids = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        assert got[doc_id] == (len(w), len(hit), len(held), ids, bool(hit) and 20 * len(hit) >= len(w)), doc_id


def test_mix_meets_its_targets(spark, folder):
    docs, _ = made_up_documents()
    sizes = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in docs}
    sources = sorted({s for *_, s in docs}, key=lambda s: (s is None, s or ""))
    of_source = {s: sum(sizes[d] for d, _, _, x in docs if x == s) for s in sources}
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sources)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(sources)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * of_source[s]}
        if not full:
            target |= share
            break
        target |= {s: 2.0 * of_source[s] for s in full}
        left, free = left - sum(target[s] for s in full), free - full
    rows = queries.document_mix(spark, folder).collect()
    taken = Counter()
    by_id = {d: s for d, _, _, s in docs}
    for r in rows:
        assert (r["size"], r.source_size) == (sizes[r.doc_id], of_source[by_id[r.doc_id]]) and 0 <= r.taken <= 2 * r["size"]
        assert r.target == pytest.approx(target[by_id[r.doc_id]])
        taken[by_id[r.doc_id]] += r.taken
    assert len(rows) == len(docs)
    for s in sources:
        assert abs(taken[s] - target[s]) <= max(sizes[d] for d in by_id if by_id[d] == s)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, queries.document_mix(spark, folder).collect()))


def test_fluency_equals_counting_all_other_documents(spark, folder):
    docs, _ = made_up_documents()
    texts = {d: re.findall(r"[^\x20\x09-\x0D]+", fold(t)) for d, t, *_ in docs}

    def grams(words):
        return Counter(tuple(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))

    total, corpus = Counter(), sum(map(len, texts.values()))
    for w in texts.values():
        total.update(grams(w))
    for r in queries.document_fluency(spark, folder).collect():
        w = texts[r.doc_id]
        own, score = grams(w), 0.0
        for k in range(len(w)):
            chance = max(total[w[k],] - own[w[k],], 0.5) / max(1, corpus - len(w))
            for n in (2, 3):
                if k < n - 1:  # no such context, so nothing to back off from
                    break
                gram = tuple(w[k - n + 1:k + 1])
                seen = total[gram] - own[gram]
                chance = seen / max(seen, total[gram[:-1]] - own[gram[:-1]]) if seen else 0.4 * chance
            score += math.log(chance)
        assert r.n_words == len(w) and r.log_score == pytest.approx(score, abs=1e-6)
