"""Conversations repaired to a legal sequence of turns and rendered for training.

A legal conversation opens with at most one system turn, then user and assistant alternate, user
first, and it ends with the assistant. Dynamic programming over that automaton finds the cheapest
repair of each conversation: turns may be merged with the one before, given another role, or
preceded by empty turns. Among repairs of equal cost the first found in a fixed order is taken.

Turns come in the order of their number, those without a number last, ties by role and text.
Repeated rows count once. An unknown or missing role is free to take the role that fits best;
a missing text is empty. Rows without a conversation id are one conversation. An empty table
gives no rows.

Long conversations are cut into parts of ``PART_TURNS`` turn numbers that are repaired in
parallel, so no task holds a whole one: each part first reports its cheapest cost between every
pair of states, then the few parts of a conversation settle the states at their borders, and
each part repairs its own turns between those.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StringType

from lodgeflow.session import stage

ROLES = ("system", "user", "assistant")
#: The state is the role of the turn before; ``start`` comes before every turn.
STATES = ("start", *ROLES)
FOLLOWERS = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
FINAL = "assistant"

MERGE_COST = 1
INSERT_COST = 2
RELABEL_COST = 3
PART_TURNS = 1024

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

EDGES = pa.list_(pa.struct({"start": pa.string(), "end": pa.string(), "cost": pa.int64()}))
BORDERS = pa.list_(pa.struct({"start": pa.string(), "end": pa.string()}))
SETTLED = pa.struct({"cost": pa.int64(), "borders": BORDERS})

#: One treatment of a turn: cost, role taken, roles inserted before it, merged with the turn before.
Step = tuple[int, str, tuple[str, ...], bool]


def bridges() -> dict[tuple[str, str], tuple[str, ...]]:
    """The fewest empty turns between a state and a turn of a role, for all that can be joined."""
    found: dict[tuple[str, str], tuple[str, ...]] = {}
    for state in STATES:
        waiting: list[tuple[str, tuple[str, ...]]] = [(state, ())]
        for at, inserted in waiting:
            for role in FOLLOWERS[at]:
                if (state, role) not in found:
                    found[state, role] = inserted
                    waiting.append((role, (*inserted, role)))
    return found


BRIDGES = bridges()


def steps(role: str | None) -> dict[str, list[Step]]:
    """For each state before a turn, its treatments: cost, role taken, roles inserted, merged."""
    out: dict[str, list[Step]] = {}
    for state in STATES:
        out[state] = []
        for taken in ROLES:
            relabel = RELABEL_COST if role in ROLES and role != taken else 0
            if taken == state:
                out[state].append((relabel + MERGE_COST, taken, (), True))
            if (state, taken) in BRIDGES:
                inserted = BRIDGES[state, taken]
                out[state].append((relabel + INSERT_COST * len(inserted), taken, inserted, False))
    return out


STEPS = {role: steps(role) for role in (*ROLES, None)}


def ending(state: str) -> tuple[str, ...]:
    """The empty turns that make a conversation in this state end legally."""
    return () if state == FINAL else (*BRIDGES[state, FINAL], FINAL)


def cheapest(roles: list[str | None], start: str) -> tuple[dict[str, int], list[dict[str, tuple[str, Step]]]]:
    """Cost of each state after the turns, and how each turn's states were reached."""
    costs, history = {start: 0}, []
    for role in roles:
        reached: dict[str, int] = {}
        how: dict[str, tuple[str, Step]] = {}
        for state, cost in costs.items():
            for step in STEPS[role if role in ROLES else None][state]:
                if step[1] not in reached or cost + step[0] < reached[step[1]]:
                    reached[step[1]] = cost + step[0]
                    how[step[1]] = state, step
        costs = reached
        history.append(how)
    return costs, history


def repair(roles: list[str | None], start: str, end: str) -> list[Step]:
    """The treatment of each turn on the cheapest way from one state to another."""
    _, history = cheapest(roles, start)
    chosen = []
    for how in reversed(history):
        end, step = how[end]
        chosen.append(step)
    return chosen[::-1]


def settle(parts: list[list[dict]]) -> tuple[list[dict[str, str]], int]:
    """The states at each part's borders on the cheapest way through all parts, and its cost."""
    costs, history = {"start": 0}, []
    for part in parts:
        reached: dict[str, int] = {}
        how: dict[str, str] = {}
        for edge in part:
            cost = costs.get(edge["start"])
            if cost is not None and (edge["end"] not in reached or cost + edge["cost"] < reached[edge["end"]]):
                reached[edge["end"]] = cost + edge["cost"]
                how[edge["end"]] = edge["start"]
        costs = reached
        history.append(how)
    end = min(costs, key=lambda s: costs[s] + INSERT_COST * len(ending(s)))
    total, borders = costs[end] + INSERT_COST * len(ending(end)), []
    for how in reversed(history):
        borders.append({"start": how[end], "end": end})
        end = how[end]
    return borders[::-1], total


def transfers(roles: list[str | None]) -> list[dict]:
    """The cheapest cost of a part's turns between each pair of states that they can join."""
    return [
        {"start": start, "end": end, "cost": cost}
        for start in STATES
        for end, cost in cheapest(roles, start)[0].items()
    ]


def openings(roles: list[str | None], start: str, end: str) -> list[str]:
    """What is written before each turn's text: the marks between turns, or a line break."""
    written = []
    for _, role, inserted, merged in repair(roles, start, end):
        closed = "" if start == "start" else CLOSE
        empty = "".join(f"{OPEN}{r}\n{CLOSE}" for r in inserted)
        written.append("\n" if merged else f"{closed}{empty}{OPEN}{role}\n")
        start = role
    return written


@F.arrow_udf(from_arrow_type(EDGES))
def transfers_udf(roles: pa.Array) -> pa.Array:
    return pa.array([transfers(r) for r in roles.to_pylist()], EDGES)


@F.arrow_udf(from_arrow_type(SETTLED))
def settle_udf(parts: pa.Array) -> pa.Array:
    settled = [settle(p) for p in parts.to_pylist()]
    return pa.array([{"cost": cost, "borders": borders} for borders, cost in settled], SETTLED)


@F.arrow_udf(ArrayType(StringType()))
def openings_udf(roles: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
    rows = zip(roles.to_pylist(), start.to_pylist(), end.to_pylist(), strict=True)
    return pa.array([openings(*row) for row in rows], pa.list_(pa.string()))


def conversation_parts(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``part`` and ``turns``: its distinct rows in order, ``role`` and ``text`` each."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**62))
    role = F.lower(F.trim("role"))
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    row = F.struct(turn.alias("turn"), role.alias("role"), text.alias("text"))
    return (
        conversations.select("conv_id", F.floor(turn / PART_TURNS).alias("part"), row.alias("row"))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set("row")).alias("turns"))
    )


def format_conversations(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns`` given, ``cost`` of the whole repair, and the part's ``text``.

    A conversation's text is that of its parts in order. Marks written out in a turn's text are
    broken up by a space, so they cannot end the turn.
    """
    parts = stage(spark, conversation_parts(conversations), "chat_parts")
    edges = parts.select("conv_id", "part", transfers_udf("turns.role").alias("edges"))
    settled = (
        edges.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("part", "edges"))).alias("parts"))
        .select("conv_id", "parts", settle_udf("parts.edges").alias("settled"))
    )
    borders = settled.select(
        "conv_id",
        F.col("settled.cost").alias("cost"),
        F.element_at("parts.part", -1).alias("last"),
        F.inline(F.arrays_zip(F.col("parts.part").alias("part"), F.col("settled.borders").alias("border"))),
    )
    joined = parts.alias("p").join(
        borders.alias("b"), F.expr("p.conv_id <=> b.conv_id AND p.part = b.part")
    )
    written = openings_udf(F.col("p.turns.role"), F.col("b.border.start"), F.col("b.border.end"))
    rows = joined.select("p.*", "b.cost", "b.last", "b.border.end", written.alias("openings"))
    body = F.array_join(F.zip_with("openings", "turns.text", lambda mark, text: F.concat(mark, text)), "")
    closing = F.when(F.col("part") == F.col("last"), F.concat(F.lit(CLOSE), ending_text(F.col("end"))))
    return rows.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "cost",
        F.concat(body, F.coalesce(closing, F.lit(""))).alias("text"),
    )


def ending_text(state: Column) -> Column:
    """The empty turns written after a conversation that stops in a state."""
    written = F.lit("")
    for name in ROLES:
        empty = "".join(f"{OPEN}{r}\n{CLOSE}" for r in ending(name))
        written = F.when(state == name, empty).otherwise(written)
    return written
