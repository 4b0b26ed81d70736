"""Cheapest repair of broken chats to an optional system turn followed by
user/assistant pairs.

Each row of a conversation becomes one letter for its role and fault, so a
conversation is a short signature and many conversations share one, or share
its end. The signatures are put in order of their reversed text and read as the
paths of an automaton that shares suffixes: a node stands for one ending. Its
cheapest cost and first edit for each state of the role grammar are worked out
once for all conversations that end so. Only the path of the present signature
is held in memory.

Texts cross the network once, to be hashed in order next to the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import ship_package

SPACE = r"[\x20\x09-\x0D]"
MUST_GO = "x"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, REROLE: 3, KEEP: 0}
TRUNCATED_COST = 3

# States of the role grammar: nothing yet, after a system turn, after a user
# turn, after a whole pair. A conversation may end in the first and the last.
START, AFTER_SYSTEM, AFTER_USER, PAIR = range(4)
NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER, (PAIR, "u"): AFTER_USER,
        (AFTER_USER, "a"): PAIR}
WANTED = ("u", "u", "a", "u")
NAMES = {"u": "user", "a": "assistant"}

Node = tuple[tuple[float, str], ...]  # by grammar state: cost to the end, first edit


def _with_inserts(own: list[tuple[float, str]]) -> Node:
    """The cheapest start of a repair when turns may be put in before the next row."""
    cost = COST[INSERT]
    best = own.copy()
    best[AFTER_USER] = min(own[AFTER_USER], (own[PAIR][0] + cost, INSERT))
    best[PAIR] = min(own[PAIR], (own[AFTER_USER][0] + cost, INSERT))
    for state in (START, AFTER_SYSTEM):
        best[state] = min(own[state], (best[AFTER_USER][0] + cost, INSERT))
    return tuple(best)


END: Node = _with_inserts([(0, ""), (float("inf"), ""), (float("inf"), ""), (0, "")])


def node_before(letter: str, after: Node) -> Node:
    """The node that reads ``letter`` and goes on with ``after``. Of equally
    cheap repairs that with the smallest edit letters is taken."""
    own = []
    for state in range(4):
        edits = [(after[state][0] + COST[DELETE], DELETE)]
        if letter != MUST_GO:
            extra = TRUNCATED_COST if letter.isupper() else 0
            edits.append((after[NEXT[state, WANTED[state]]][0] + COST[REROLE] + extra, REROLE))
            if (state, letter.lower()) in NEXT:
                edits.append((after[NEXT[state, letter.lower()]][0] + extra, KEEP))
        own.append(min(edits))
    return _with_inserts(own)


class Endings:
    """The automaton's path for the present signature, from its end."""

    def __init__(self):
        self.signature, self.nodes = "", [END]

    def repair(self, backwards: str) -> tuple[int, str]:
        """Cost and edits for a signature given from its end. What it shares
        with the one before is not worked out again."""
        shared, limit = 0, min(len(backwards), len(self.signature))
        if backwards[:limit] == self.signature[:limit]:
            shared = limit
        else:
            while backwards[shared] == self.signature[shared]:
                shared += 1
        del self.nodes[shared + 1:]
        for letter in backwards[shared:]:
            self.nodes.append(node_before(letter, self.nodes[-1]))
        self.signature = backwards
        left, state, edits = len(backwards), START, []
        while edit := self.nodes[left][state][1]:
            edits.append(edit)
            if edit in (INSERT, REROLE):
                state = NEXT[state, WANTED[state]]
            elif edit == KEEP:
                state = NEXT[state, backwards[left - 1].lower()]
            left -= edit != INSERT
        return int(self.nodes[len(backwards)][START][0]), "".join(edits)


# -- streams of rows (Python workers) ------------------------------------------

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
ARROW = {"string": pa.string(), "long": pa.int64()}


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def signatures(rows: Iterator[dict]) -> Iterator[dict]:
    """One row per conversation from its sorted rows, each conversation led by
    a row of its own."""
    now, letters = None, []
    for row in rows:
        if row["lead"]:
            if now:
                yield now | {"backwards": "".join(reversed(letters))}
            now, letters = {"id": row["id"], **dict.fromkeys(COUNTS, 0)}, []
            initial = first = last = None
            continue
        turn, before, initial = row["turn"], initial, row["initial"]
        if turn is not None:
            if last is not None and turn > last:
                now["gaps"] += turn - last - 1
            last = turn
        if letters and before + initial not in ("su", "ua", "au"):
            now["illegal"] += 1
        fault = "blank" if row["blank"] else "duplicate" if row["seen"] else "truncated" if row["open"] else None
        if fault:
            now[fault] += 1
        letter = initial if initial in ("s", "u", "a") else "o"
        letters.append(MUST_GO if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    if now:
        yield now | {"backwards": "".join(reversed(letters))}


def repairs(rows: Iterator[dict]) -> Iterator[dict]:
    endings = Endings()
    for row in rows:
        cost, audit = endings.repair(row.pop("backwards"))
        yield row | {"cost": cost, "audit": audit}


def repaired_texts(rows: Iterator[dict]) -> Iterator[dict]:
    """Hash each repaired conversation as its rows pass by; the row that leads
    them has the edits."""
    now = None

    def put(role: str, text: str) -> None:
        nonlocal empty
        digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
        empty = False

    def inserted() -> None:
        nonlocal at, state
        while now["audit"][at:at + 1] == INSERT:
            put(NAMES[WANTED[state]], "")
            state, at = NEXT[state, WANTED[state]], at + 1

    def done() -> dict:
        inserted()
        return now | {"repaired_sha256": digest.hexdigest()}

    for row in rows:
        if row["lead"]:
            if now:
                yield done()
            now = {c: row[c] for c in ("id", *COUNTS, "cost", "audit")}
            digest, empty, at, state = hashlib.sha256(), True, 0, START
            continue
        inserted()
        edit, at = now["audit"][at], at + 1
        if edit == DELETE:
            continue
        initial = row["role"][:1] if edit == KEEP else WANTED[state]
        put(row["role"] if edit == KEEP else NAMES[initial], row["text"])
        state = NEXT[state, initial]
    if now:
        yield done()


def _stream(df: DataFrame, work: Callable, columns: str) -> DataFrame:
    """Run ``work`` over each partition's rows, one at a time."""
    schema = pa.schema([(c.split()[0], ARROW[c.split()[1]]) for c in columns.split(", ")])
    return df.mapInArrow(lambda batches: _batches(work(_rows(batches)), schema), columns)


# -- plan ------------------------------------------------------------------------


def repair_conversations(turns: DataFrame, ids: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation in ``ids``.

    Returns id, gaps (turn numbers left out), the number of blank, duplicate
    and truncated rows, illegal (neighbouring roles that do not follow each
    other), cost, audit (edits in order: K keep, R change the role, D delete, I
    insert) and repaired_sha256 (of the repaired rows as ``role:text`` lines).

    Rows of a conversation go by turn, missing turns first; those of one turn
    by role, then text. A row counts once: blank, else duplicate (role and text
    seen before), else truncated (no final ``.``, ``!`` or ``?``). Blank and
    duplicate rows must go. Null roles and texts are empty. A conversation
    without rows has zeros and an empty audit; repeated ids count once. Other
    columns are not read.
    """
    ship_package(turns.sparkSession)
    id_type = ids.schema[id_col].dataType

    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    rows = turns.select(F.col(id_col).cast("string").alias("id"), F.lit(False).alias("lead"),
                        F.col(turn_col).cast("long").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    # The first letters put rows of one turn in order, the hash tells the rest apart.
    rows = rows.withColumns({"opening": F.substring("text", 1, 32), "digest": F.md5("text")})
    order = ["id", F.desc("lead"), F.asc_nulls_first("turn"), "role", "opening", "digest"]
    again = F.expr("row_number() OVER (PARTITION BY id, role, digest ORDER BY turn NULLS FIRST) > 1")
    short = rows.select(
        "id", "lead", "turn", "role", "opening", "digest", F.substring("role", 1, 1).alias("initial"),
        (~F.col("text").rlike(f"[^{SPACE[1:]}")).alias("blank"), (~F.col("text").rlike(f"[.!?]{SPACE}*\\z")).alias("open"))
    leads = ids.select(F.col(id_col).cast("string").alias("id"), F.lit(True).alias("lead")).distinct()
    by_conversation = (short.withColumn("seen", again).unionByName(leads, allowMissingColumns=True)
                       .repartition("id").sortWithinPartitions(*order))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    found = _stream(by_conversation.select("id", "lead", "turn", "initial", "blank", "seen", "open"), signatures,
                    f"id string, {counts}, backwards string")
    # The id spreads a signature that many conversations share.
    by_ending = found.repartitionByRange("backwards", "id").sortWithinPartitions("backwards")
    repaired = _stream(by_ending, repairs, f"id string, {counts}, cost long, audit string")
    both = (rows.unionByName(repaired.withColumn("lead", F.lit(True)), allowMissingColumns=True)
            .repartition("id").sortWithinPartitions(*order))
    out = _stream(both.select("id", "lead", "role", "text", *COUNTS, "cost", "audit"), repaired_texts,
                  f"id string, {counts}, cost long, audit string, repaired_sha256 string")
    return out.withColumn("id", F.col("id").cast(id_type))
