"""Ranked search and conversation repair on small rows made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter

from vitrine.llm import lexical_search
from vitrine.llm.conversation_repair import repair_conversations


def ranked(texts, items, best):
    """All scores by definition: id of each item to its best (doc id, score)."""
    def terms(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)

    docs = [(i, Counter(terms(t))) for i, t in texts]
    sizes = [sum(c.values()) for _, c in docs]
    n, words = sum(s > 0 for s in sizes), sum(sizes)
    out = {}
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t in asked
                  if (df := sum(t in c for _, c in docs))}
        scores = [(-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * (50 + 50 * size * n // words)))
                        for t, w in weight.items() if t in c), i) for (i, c), size in zip(docs, sizes) if words]
        out[item] = [(i, -s) for s, i in sorted(s for s in scores if s[0] < 0)[:best]]
    return out


def test_ranked_search_equals_scoring_every_document(spark, monkeypatch):
    # Small leaves and trees, so that documents fill several of each.
    draw = random.Random(3)
    words = [f"w{k}" for k in range(60)]
    weights = [1 / (k + 1) for k in range(60)]
    texts = [" ".join(draw.choices(words, weights, k=draw.choice((1, 5, 30, 80)))) for _ in range(900)]
    texts += ["w1, W2; É w3"] * 300 + [None, "", "- !", "w5 " * 30_000, "É é"]
    docs = [(i * 7 % 1300, t) for i, t in enumerate(texts)]
    items = [(k, " ".join(draw.choices(words, k=draw.choice((1, 4, 20))))) for k in range(12)]
    items += [(20, None), (21, "unseen"), (22, "w1"), (22, "w2 É"), (22, "w1"), (23, "")]
    monkeypatch.setattr(lexical_search, "CHARACTERS_PER_BLOCK", 200)
    found = lexical_search.rank_documents(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, terms string").repartition(3),
        spark.createDataFrame([(*i, "y") for i in items], "item_id long, text string, id string"))
    got = {}
    for r in sorted(found.collect()):
        assert r["rank"] == len(got.setdefault(r.item_id, [])) + 1
        got[r.item_id].append((r.id, r.score))
    assert got == {k: v for k, v in ranked(docs, items, 50).items() if v}


def test_tree_leaves_out_only_what_cannot_win(monkeypatch):
    import numpy as np

    monkeypatch.setattr(lexical_search, "LEAF", 4)
    draw = random.Random(8)
    vectors = []
    for _ in range(400):
        terms = np.array(sorted(draw.sample(range(12), draw.choice((1, 3, 6)))))
        vectors.append((terms, np.array([draw.choice((1, 1, 2, 9)) for _ in terms])))
    vectors += [vectors[0]] * 30
    sizes = np.array([int(c.sum()) for _, c in vectors])
    queries = lexical_search.Queries([0], [], np.arange(100, 1300, 100), len(vectors), int(sizes.sum()), 10)
    tree = lexical_search.Tree(list(range(len(vectors))), sizes, vectors, queries)
    assert (~tree.is_leaf).sum() > 5 and (tree.last - tree.first)[tree.is_leaf].sum() == len(vectors)
    for _ in range(30):
        terms = np.array(sorted(draw.sample(range(12), 4)))
        weights = queries.weights[terms]
        scores = (weights[:, None] * tree.shares[terms]).sum(0)
        expected = sorted((-int(s), True, tree.ids[k]) for k, s in enumerate(scores) if s > 0)[:10]
        assert tree.search(terms, weights, [], 10) == expected


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, items.where("false")).collect() == []
    assert lexical_search.rank_documents(docs.where("false"), items).collect() == []


def test_conversation_repairs(spark):
    # Chats made up for the test, with missing, repeated, cut off and misplaced turns.
    chats = {
        "good": [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Yes!")],
        "gap": [(0, "user", "Hi?"), (4, "user", "So?"), (5, "assistant", "Yes. ")],
        "twice": [(0, "user", "Hi?"), (0, "user", "Hi?"), (1, "assistant", "No")],
        "odd": [(None, None, None), (None, "tool", "x."), (3, "assistant", "\n")],
        "long": [(k, "ua"[k % 2], f"{k}.") for k in range(20_000)],
    }
    turns = spark.createDataFrame([(c, *row, 0, "z") for c, rows in chats.items() for row in rows],
                                  "conv_id string, turn long, role string, text string, lead int, audit string")
    ids = spark.createDataFrame([(c,) for c in [*chats, "gone", "good"]], "conv_id string")
    got = {r.id: tuple(r)[1:] for r in repair_conversations(turns, ids).collect()}

    def hashed(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        "good": (0, 0, 0, 0, 0, 0, "KKK", hashed("system:Be kind.", "user:Hi?", "assistant:Yes!")),
        "gap": (3, 0, 0, 0, 1, 3, "KIKK", hashed("user:Hi?", "assistant:", "user:So?", "assistant:Yes. ")),
        "twice": (0, 0, 1, 1, 1, 7, "KDK", hashed("user:Hi?", "assistant:No")),
        "odd": (0, 2, 0, 0, 2, 12, "DDD", hashed("")),
        "long": (0, 0, 0, 0, 0, 0, "K" * 20_000, hashed(*(f"{'ua'[k % 2]}:{k}." for k in range(20_000)))),
        "gone": (0, 0, 0, 0, 0, 0, "", hashed(""))}
    assert repair_conversations(turns.where("false"), ids.where("false")).collect() == []
