"""Repair of damaged conversations by the cheapest sequence of edits.

A sound conversation is empty, or has an optional system turn followed by
pairs of a user and an assistant turn, none of them blank or repeated.  Each
turn is kept, deleted or given another role, and empty turns may be inserted.

Turns are sorted across the cluster and cut into short stretches, so that no
conversation is too long for a task.  Iterative-deepening A* finds the
cheapest edits of a stretch for each pair of states before and after it: a
depth-first search in the ASCII order of the edits' letters, under a cost bound
that rises until a path fits.  A table keeps the budgets with which a state has
failed.  The first path found is the cheapest, and the first in ASCII order
among equals.  Then the stretches of a conversation are joined at the states
that cost least.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

# Faults of a turn.  Blank and repeated turns have to go.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"

# Turns searched at once.
STRETCH = 32

WHITE_SPACE = " \t\n\x0b\x0c\r"

# The state of a conversation is its last role's initial.  After each state: the
# initials that may follow, of which the last is that of an inserted turn.
_FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}

# What completes a conversation that ends in a state: cost and edits.
_ENDINGS = {"": (0, ""), "s": (2 * INSERT_COST, INSERT * 2), "u": (INSERT_COST, INSERT), "a": (0, "")}


def cheapest_edits(roles: str, faults: str, before: str, after: str) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from one state to another.

    ``roles`` and ``faults`` hold a letter per turn.  Nothing is inserted
    after the last turn.  None if no edits lead there.
    """
    count = len(roles)
    forced = [fault in (BLANK, DUPLICATE) for fault in faults]
    extra = [TRUNCATED_COST * (fault == TRUNCATED) for fault in faults]
    if after in ("", "s") and before != after and (before or not any(r == "s" and not f for r, f in zip(roles, forced))):
        return None
    least = [0]
    for at in reversed(range(count)):
        least.insert(0, least[0] + (DELETE_COST if forced[at] else extra[at]))
    failed: dict[tuple[int, str], int] = {}

    def search(at: int, state: str, budget: int) -> str | None:
        if budget < least[at] or failed.get((at, state), -1) >= budget:
            return None
        if at == count:
            return "" if state == after else None
        added = _FOLLOWING[state][-1]
        steps = [(DELETE, at + 1, state, DELETE_COST), (INSERT, at, added, INSERT_COST)]
        if not forced[at] and roles[at] in _FOLLOWING[state]:
            steps.append((KEEP, at + 1, roles[at], extra[at]))
        if not forced[at]:
            steps.append((REROLE, at + 1, added, REROLE_COST + extra[at]))
        for letter, place, reached, cost in steps:
            rest = search(place, reached, budget - cost)
            if rest is not None:
                return letter + rest
        failed[at, state] = budget
        return None

    bound = least[0]
    while (edits := search(0, before, bound)) is None:
        bound += 1
    return bound, edits


@lru_cache(maxsize=20_000)
def _ways(roles: str, faults: str) -> list[dict]:
    """The cheapest edits of a stretch for each pair of states around it."""
    found = ((before, after, cheapest_edits(roles, faults, before, after)) for before in _FOLLOWING for after in _FOLLOWING)
    return [{"before": before, "after": after, "cost": way[0], "edits": way[1]} for before, after, way in found if way]


_WAYS = ArrayType(StructType().add("before", StringType()).add("after", StringType()).add("cost", LongType()).add("edits", StringType()))
_EDITS = StructType().add("cost", LongType()).add("audit", StringType())


@F.arrow_udf(_WAYS)
def _search(roles: pa.Array, faults: pa.Array) -> pa.Array:
    return pa.array(list(map(_ways, roles.to_pylist(), faults.to_pylist())), to_arrow_type(_WAYS))


def join_stretches(stretches: list[list[dict]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, given those of its stretches."""
    # From the end backwards.  No way's letters begin with those of another, so a tie is settled within its stretch.
    costs = {state: cost for state, (cost, _) in _ENDINGS.items()}
    choices: list[dict[str, tuple[int, str, str]]] = []
    for ways in reversed(stretches):
        best: dict[str, tuple[int, str, str]] = {}
        for way in ways:
            if way["after"] in costs:
                edits = way["edits"] + ("" if choices else _ENDINGS[way["after"]][1])
                found = (way["cost"] + costs[way["after"]], edits, way["after"])
                best[way["before"]] = min(found, best.get(way["before"], found))
        choices.append(best)
        costs = {state: cost for state, (cost, _, _) in best.items()}
    state, letters = "", []
    for best in reversed(choices):
        _, edits, state = best[state]
        letters.append(edits)
    return costs[""], "".join(letters)


@F.arrow_udf(_EDITS)
def _join(stretches: pa.Array) -> pa.Array:
    rows = (join_stretches(row) for row in stretches.to_pylist())
    return pa.array([{"cost": cost, "audit": audit} for cost, audit in rows], to_arrow_type(_EDITS))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns into stretches of one conversation each."""
    def turns(batch: pa.RecordBatch) -> Iterator[tuple[dict, str, str]]:
        for row in batch.to_pylist():
            for copy in range(row["copies"]):
                yield row["key"], row["initial"], DUPLICATE if copy and row["fault"] != BLANK else row["fault"]

    place = 0
    for batch in batches:
        found = []
        for key, own in groupby(turns(batch), key=lambda turn: turn[0]):
            while stretch := [turn for _, turn in zip(range(STRETCH), own)]:
                found.append({"key": key, "place": place, "roles": "".join(turn[1] for turn in stretch), "faults": "".join(turn[2] for turn in stretch)})
                place += 1
        schema = pa.schema([batch.schema.field("key"), ("place", pa.int64()), ("roles", pa.string()), ("faults", pa.string())])
        yield pa.RecordBatch.from_pylist(found, schema)


def _turns(turns: DataFrame, conversation: str) -> DataFrame:
    """The columns that matter, under names of their own; turns are ordered by turn, role and digest."""
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    # A missing id is an id like others; within a struct it equals itself.
    return turns.select(F.struct(F.col(conversation).alias("id")).alias("key"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), F.unhex(F.md5(text.cast("binary"))).alias("digest"), text.alias("text"))


def _fault(text: Column) -> Column:
    end = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    return F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def plan_repairs(turns: DataFrame, *, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that make it sound.

    ``turns`` has the conversation's id and the columns ``turn``, ``role`` and
    ``text``; others are ignored.  The turns of a conversation are ordered by
    ``turn``, missing ones first; equal ones by role, then by the text's MD5.

    * ``gaps``: turn numbers missing between the smallest and the largest
    * ``blank``, ``duplicate``, ``truncated``: turns without any text, with role
      and text of an earlier turn, or not ending in a sentence's end; each turn
      counts once, in this order
    * ``illegal``: neighbours whose roles may not follow each other
    * ``cost``, ``audit``: the cheapest edits' cost, and their initials (Delete,
      Insert, Keep, Rerole) in order; of equally cheap ones the first in ASCII order

    A missing role or text counts as one space.  An empty table gives none.
    """
    rows = _turns(turns, conversation).select("key", "turn", "role", "digest", _fault(F.col("text")).alias("fault"))
    numbers = rows.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    # Equal rows are merged first, so that many copies of one turn don't meet in a task.
    distinct = rows.groupBy("key", "turn", "role", "digest", "fault").agg(F.count("*").alias("copies"))
    repeated = (
        distinct.groupBy("key", "role", "digest").agg(F.count("*").alias("places"), F.min(F.struct("turn")).alias("first"))
        .where("places > 1").drop("places")
    )
    again = (F.col("fault") != BLANK) & F.col("first").isNotNull() & (F.struct("turn") != F.col("first"))
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    order = ["key", "turn", "role", "digest"]
    stretches = (
        distinct.join(repeated, ["key", "role", "digest"], "left")
        .withColumn("fault", F.when(again, DUPLICATE).otherwise(F.col("fault")))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("key", initial.alias("initial"), "fault", "copies")
        .mapInArrow(_cut, StructType([rows.schema["key"]]).add("place", LongType()).add("roles", StringType()).add("faults", StringType()))
        # Partitions are in order, and so are the stretches within each.
        .select("key", F.struct(F.spark_partition_id().alias("part"), "place", "roles", "faults",
                                _search("roles", "faults").alias("ways")).alias("stretch"))
    )
    whole = stretches.groupBy("key").agg(F.array_sort(F.collect_list("stretch")).alias("stretches"))
    found = whole.select("key", F.array_join("stretches.roles", "").alias("roles"), F.array_join("stretches.faults", "").alias("faults"),
                         _join("stretches.ways").alias("edits"))
    count = lambda fault: (F.length("faults") - F.length(F.replace("faults", F.lit(fault), F.lit("")))).cast("long")
    legal = F.regexp_count("roles", F.lit("(?=su|ua|au)"))
    return found.join(numbers, "key").select(
        F.col("key.id").alias(conversation), "gaps", count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"),
        count(TRUNCATED).alias("truncated"), (F.length("roles") - 1 - legal).cast("long").alias("illegal"), "edits.cost", "edits.audit")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out each conversation's edits; they come before its turns."""
    key, place, role, edits = None, 0, "", iter("")

    def kept(row_key: dict, row_role: str, text: str) -> dict:
        nonlocal place, role
        place, role = place + 1, row_role
        return {"key": row_key, "place": place - 1, "role": role, "text": text}

    def inserted() -> str:
        return _ROLES[_FOLLOWING[role[:1]][-1]]

    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["edits"] is not None:
                found.extend(kept(key, inserted(), "") for _ in edits)
                key, place, role, edits = row["key"], 0, "", iter(row["edits"])
                continue
            while (letter := next(edits)) == INSERT:
                found.append(kept(key, inserted(), ""))
            if letter != DELETE:
                found.append(kept(key, row["role"] if letter == KEEP else inserted(), row["text"]))
        yield pa.RecordBatch.from_pylist(found, pa.schema([(name, batch.schema.field(name).type) for name in ("key", "place", "role", "text")]))
    if last := [kept(key, inserted(), "") for _ in edits]:
        yield pa.RecordBatch.from_pylist(last, pa.schema([(name, batch.schema.field(name).type) for name in ("key", "place", "role", "text")]))


def repair_conversations(turns: DataFrame, plan: DataFrame, *, conversation: str = "conv_id") -> DataFrame:
    """The repaired turns, as rows (id, ``place``, ``role``, ``text``) with places from 0.

    ``plan`` is what ``plan_repairs`` found for the same turns.  The turns of a
    conversation stand together and in order, in one partition; they are read
    one after the other, so that a conversation may be longer than memory.
    """
    rows = _turns(turns, conversation).withColumns({"place": F.lit(0).cast("long"), "edits": F.lit(None).cast("string")})
    edits = plan.select(F.struct(F.col(conversation).alias("id")).alias("key"), F.lit(-1).cast("long").alias("place"), F.col("audit").alias("edits"))
    order = ["key", "place", "turn", "role", "digest"]
    return (
        rows.unionByName(edits, allowMissingColumns=True).repartition("key").sortWithinPartitions(*order)
        .select("key", "place", "role", "text", "edits")
        .mapInArrow(_edit, StructType([rows.schema["key"]]).add("place", LongType()).add("role", StringType()).add("text", StringType()))
        .select(F.col("key.id").alias(conversation), "place", "role", "text")
    )


def digest_conversations(repaired: DataFrame, *, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation (``repaired_sha256``): ``role:text`` of its turns, a newline between them."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            found = []
            for key, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    found += [state] if state else []
                    state = (key, hashlib.sha256())
                state[1].update(f"{'\n' * (place > 0)}{role}:{text}".encode())
            yield packed(found, batch.schema)
        if state:
            yield packed([state], batch.schema)

    def packed(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key for key, _ in found], schema.field(0).type),
                                           pa.array([total.hexdigest() for _, total in found], pa.string())], [conversation, "repaired_sha256"])

    return repaired.select(conversation, "place", "role", "text").mapInArrow(
        digest, StructType([repaired.schema[conversation]]).add("repaired_sha256", StringType()))
