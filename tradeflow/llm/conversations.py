"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is empty or has an optional system turn, then user and assistant in turns. Each
turn is reduced to one sign for its role and fault. Conversations sorted by their signs from the end share
the nodes of their common endings, so the least cost from a node to the end, and the edit that leads
there, is found once per node and grammar state, whatever number of conversations pass through it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.operators.links import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# What a turn adds that stays although its text breaks off.
TRUNCATED_COST = 5
SIGNS = {"system": "s", "user": "u", "assistant": "a"}
# The sign of a turn that has to go; a truncated turn has its role's sign in upper case.
GONE, OTHER_ROLE = "x", "o"
WHITE_SPACE = r"\x20\x09-\x0D"

# Grammar states are named for the last role that stands: none, system, user, assistant.
START = ""
STATES = [START, "s", "u", "a"]
FOLLOWING = {START: "u", "s": "u", "u": "a", "a": "u"}


def _may_keep(state: str, sign: str) -> bool:
    return sign == FOLLOWING[state] or state == START and sign == "s"


def node(sign: str, rest: dict[str, tuple]) -> dict[str, tuple]:
    """For each grammar state before a turn: the least cost to the end, the edits up to this turn, the state after it.

    ``rest`` is the node of the turns that follow. Of edits with equal costs the first in ASCII order win.
    """
    role, extra, best = sign.lower(), TRUNCATED_COST * sign.isupper(), {}
    for state in STATES:
        options = [(COSTS[DELETE] + rest[state][0], DELETE, state)]
        if sign != GONE:
            options.append((COSTS[REROLE] + extra + rest[FOLLOWING[state]][0], REROLE, FOLLOWING[state]))
            if _may_keep(state, role):
                options.append((extra + rest[role][0], KEEP, role))
        best[state] = min(options)
    return {state: min(best[state], _inserted(1, best[FOLLOWING[state]]), _inserted(2, best[FOLLOWING[FOLLOWING[state]]])) for state in STATES}


def _inserted(n: int, option: tuple) -> tuple:
    return (n * COSTS[INSERT] + option[0], INSERT * n + option[1], option[2])


END = {START: (0, "", None), "a": (0, "", None), "u": (COSTS[INSERT], INSERT, None), "s": (2 * COSTS[INSERT], INSERT * 2, None)}


def audits(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits for each signature; those with equal endings should follow each other."""
    nodes, last = [END], ""
    for signature in signatures:
        backwards = signature[::-1]
        shared = len(os.path.commonprefix([backwards, last]))
        del nodes[shared + 1 :]
        for sign in backwards[shared:]:
            nodes.append(node(sign, nodes[-1]))
        last, state, edits = backwards, START, []
        for at in reversed(nodes):
            edits.append(at[state][1])
            state = at[state][2]
        yield nodes[-1][START][0], "".join(edits)


def _turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``id``, ``turn``, ``role`` and ``text``, null roles and texts as one space, and ``digest`` to order turns of one number."""
    return turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), F.coalesce(role_col, F.lit(" ")).alias("role"),
                        F.coalesce(text_col, F.lit(" ")).alias("text")).withColumn("digest", F.md5(F.col("text").cast("binary")))


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """``rows`` in Arrow batches of ``size``."""
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _mapped(df: DataFrame, rows, like: DataFrame, size: int = 2000) -> DataFrame:
    """``rows`` (a function of an iterator of tuples) over each partition of ``df``, with the columns of ``like``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(like.schema)
    return df.mapInArrow(lambda batches: _batches(rows(_values(batches)), schema, size), like.schema)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]


def _signed(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation from its turns in order; only its signs are held in memory."""
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        signs, faults, illegal, last = [], dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, None
        first_turn = last_turn = None
        distinct = 0
        for _, turn, role, fault in turns:
            sign = SIGNS.get(role, OTHER_ROLE)
            signs.append(GONE if fault in ("blank", "duplicate") else sign.upper() if fault else sign)
            if fault:
                faults[fault] += 1
            illegal += last is not None and last + role[:1] not in ("su", "ua", "au")
            last = role[:1]
            if turn is not None and turn != last_turn:
                first_turn, last_turn, distinct = turn if first_turn is None else first_turn, turn, distinct + 1
        gaps = last_turn - first_turn + 1 - distinct if distinct else 0
        yield conversation, "".join(signs), gaps, *faults.values(), illegal


def audit_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: id, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost``, ``audit``.

    Turns count in ascending order, null numbers first, turns of one number by role and text. ``gaps`` are
    numbers missing between the first and the last. A turn has one fault: no text, a role and text that
    came before, or a text that does not end in ``.``, ``!`` or ``?``. ``illegal`` counts neighbours whose
    roles do not follow each other. ``audit`` has one letter per edit: K keeps a turn, R gives it the role
    that is due, D deletes it, I inserts an empty one. Null roles and texts count as one space; a null id
    is a conversation of its own. An empty table has no audits.
    """
    rows = _turns(turns, id_col, turn_col, role_col, text_col)
    ending = F.regexp_extract("text", rf"([^{WHITE_SPACE}])[{WHITE_SPACE}]*\z", 1)
    copy = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn"))
    # Texts stay behind: an order by id, turn and digest needs only the narrow columns.
    faults = (rows.select("id", "turn", "role", "digest", ending.alias("ending")).repartition("id").withColumn("copy", copy)
              .sortWithinPartitions("id", "turn", "role", "digest", "copy")
              .select("id", "turn", "role", F.when(F.col("ending") == "", "blank").when(F.col("copy") > 1, "duplicate")
                      .when(~F.col("ending").isin(".", "!", "?"), "truncated").alias("fault")))
    counts = [F.lit(0).cast("long").alias(c) for c in COUNTS]
    signed = stored(_mapped(faults, _signed, rows.select("id", F.lit("").alias("signs"), *counts)))

    def audited(conversations: Iterator[tuple]) -> Iterator[tuple]:
        ahead: list[tuple] = []

        def signatures() -> Iterator[str]:
            for row in conversations:
                ahead.append(row)
                yield row[1]

        for cost, audit in audits(signatures()):
            conversation, _, *found = ahead.pop()
            yield conversation, *found, cost, audit

    backwards = [F.reverse("signs"), F.col("id")]
    ranged = signed.repartitionByRange(*backwards).sortWithinPartitions(*backwards)
    return _mapped(ranged, audited, signed.select("id", *COUNTS, F.lit(0).cast("long").alias("cost"), F.lit("").alias("audit"))).withColumnRenamed("id", id_col)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each conversation's id, with an iterator of its repaired turns (role, text, edit). Its audit is its first row."""
    due = lambda last: "assistant" if last == "user" else "user"
    for conversation, own in groupby(rows, key=lambda row: row[0]):
        def turns() -> Iterator[tuple]:
            last, edits = None, iter(next(own)[1])
            for edit in edits:
                if edit == INSERT:
                    last = due(last)
                    yield last, "", edit
                    continue
                _, _, role, text = next(own)
                if edit != DELETE:
                    last = role if edit == KEEP else due(last)
                    yield last, text, edit

        yield conversation, turns()


def _with_audits(turns: DataFrame, audited: DataFrame, names: tuple[str, str, str, str]) -> DataFrame:
    """Each conversation's audit, then its turns in order, so that a task holds one turn at a time."""
    rows = _turns(turns, *names).withColumn("audit", F.lit(None).cast("string"))
    first = audited.select(F.col(names[0]).alias("id"), "audit")
    return (rows.unionByName(first, allowMissingColumns=True).repartition("id")
            .sortWithinPartitions("id", F.col("audit").isNull(), "turn", "role", "digest").select("id", "audit", "role", "text"))


def repaired_turns(turns: DataFrame, audited: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: id, turn (from 0), role, text and the ``edit`` that each turn had.

    ``audited`` comes from :func:`audit_conversations` over the same turns.
    """

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, own in _edited(rows):
            for k, (role, text, edit) in enumerate(own):
                yield conversation, k, role, text, edit

    names = (id_col, turn_col, role_col, text_col)
    like = turns.select(id_col, *(F.lit(v).cast(kind).alias(c) for v, kind, c in ((0, "long", turn_col), ("", "string", role_col), ("", "string", text_col), ("", "string", "edit"))))
    return _mapped(_with_audits(turns, audited, names), repaired, like, 200)


def repaired_digests(turns: DataFrame, audited: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """SHA-256 of every repaired conversation as lines of role, colon and text: id, ``repaired_sha256``."""

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, own in _edited(rows):
            total = hashlib.sha256()
            for k, (role, text, _) in enumerate(own):
                total.update(("\n" * (k > 0) + f"{role}:{text}").encode())
            yield conversation, total.hexdigest()

    names = (id_col, turn_col, role_col, text_col)
    return _mapped(_with_audits(turns, audited, names), digests, turns.select(id_col, F.lit("").alias("repaired_sha256")))
