"""Repair of conversations whose turns don't alternate, at the least cost.

A legal conversation may begin with a system turn; then user and assistant take turns and
the assistant has the last word. Each given turn can join the one before it, change its
role, or have an empty turn put before it. Dynamic programming over the automaton of
legal turns finds the cheapest repair. A block of turns is summed up by the costs from
each state to each other, and so is a long stretch of blocks. The states between stretches
are chosen first, then those between their blocks, then the turns within each block, so a
conversation of any length is worked on by many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwire.llm.stores import checkpointed, written

ROLES = ["system", "user", "assistant"]
# A state is the role of the last turn, or the start.
STATES = ["start", *ROLES]
NEXT = {"start": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]}
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 0.5  # NAME: giving a role to a turn without a known one
MARKER = re.compile(r"<\|(im_(?:start|end)\|>)", re.IGNORECASE)
# Turns of a block, and blocks of a stretch: no task holds more of one conversation than these,
# or than the costs of its stretches, a million turns each.
BLOCK = 256
STRETCH = 4096
# Long conversations whose ids are sent to all tasks at most.
MAX_BROADCAST = 100_000


def moves(role: str | None) -> list[list[tuple[float, str, str | None]]]:
    """From each state to each: (cost, how the turn is taken, inserted role) for a turn of this role."""
    table = []
    for state in STATES:
        line = []
        for to in STATES:
            change = 0.0 if to == role else RELABEL if role in ROLES else NAME
            between = [x for x in NEXT[state] if to in NEXT[x]]
            if to == "start":
                line.append((np.inf, "", None))
            elif to in NEXT[state]:
                line.append((change, "turn", None))
            elif to == state:
                line.append((change + MERGE, "merge", None))
            elif between:
                line.append((change + INSERT, "turn", between[0]))
            else:
                line.append((np.inf, "", None))
        table.append(line)
    return table


MOVES = {role: moves(role) for role in [*ROLES, None]}
COSTS = {role: np.array([[m[0] for m in line] for line in table]) for role, table in MOVES.items()}
# A conversation that stops at the user gets an empty answer.
END = np.array([np.inf, INSERT + INSERT, INSERT, 0.0])


def known(role: str | None) -> str | None:
    """The role in lower case without white space around it, if it is one of the three."""
    role = (role or "").strip().lower()
    return role if role in ROLES else None


def block_costs(roles: list[str | None]) -> np.ndarray:
    """Least cost from each state before the turns to each state after them."""
    total = np.where(np.eye(len(STATES)) > 0, 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role][None]).min(1)
    return total


def joined_costs(blocks: list[np.ndarray]) -> np.ndarray:
    """Least cost from each state before the blocks to each state after them."""
    total = blocks[0]
    for costs in blocks[1:]:
        total = (total[:, :, None] + costs[None]).min(1)
    return total


def boundaries(blocks: list[np.ndarray], start: int = 0, end: int | None = None) -> list[int]:
    """The states between blocks on the cheapest way from ``start`` to ``end``, by default to a legal end."""
    best, came = np.where(np.arange(len(STATES)) == start, 0.0, np.inf), []
    for costs in blocks:
        ways = best[:, None] + costs
        came.append(ways.argmin(0))
        best = ways.min(0)
    states = [int((best + END).argmin()) if end is None else end]
    for step in reversed(came):
        states.append(int(step[states[-1]]))
    return states[::-1]


def repair(turns: list[tuple[str | None, str | None]], start: int, end: int, closing: bool) -> tuple[list[tuple[str, str, str]], float]:
    """The turns between two states as (role, text, action), with the cost; ``closing`` ends the conversation.

    Actions: keep, relabel, insert, merge (text that goes on with the turn before it).
    """
    best, came = np.full(len(STATES), np.inf), []
    best[start] = 0.0
    roles = [known(role) for role, _ in turns]
    for role in roles:
        ways = best[:, None] + COSTS[role]
        came.append(ways.argmin(0))
        best = ways.min(0)
    path, cost = [end], float(best[end])
    for step in reversed(came):
        path.append(int(step[path[-1]]))
    path.reverse()
    out = []
    for (_, text), role, a, b in zip(turns, roles, path, path[1:], strict=False):
        _, how, inserted = MOVES[role][a][b]
        if inserted:
            out.append((inserted, "", "insert"))
        out.append((STATES[b], text or "", "merge" if how == "merge" else "keep" if STATES[b] == role else "relabel"))
    while closing and STATES[end] != "assistant":
        end = STATES.index(NEXT[STATES[end]][-1])
        out.append((STATES[end], "", "insert"))
        cost += INSERT
    return out, cost


def render(turns: list[tuple[str, str, str]], first: bool, closing: bool) -> str:
    """Repaired turns in chat markup; a turn is closed by the next one, so blocks can be joined as they are.

    A marker within a text gets a backslash, so that no text can end its turn or open one.
    """
    out = []
    for role, text, action in turns:
        text = MARKER.sub(r"<\\|\1", text)
        if action == "merge":
            out.append("\n" + text)
        else:
            out.append(f"{'' if first else '<|im_end|>' + chr(10)}<|im_start|>{role}\n{text}")
            first = False
    return "".join(out) + "<|im_end|>\n" * closing


def matrix(costs: list[float]) -> np.ndarray:
    """Costs from each state to each, as they are stored in a list."""
    return np.array(costs).reshape(len(STATES), -1)


def format_chats(turns: DataFrame) -> DataFrame:
    """Repaired and rendered conversations of a table (conv_id, turn, role, text).

    Turns are taken by their number, equal ones by role and text; repeated rows are turns of
    their own. Returns conv_id, part, n_turns, n_inserted, n_merged, n_relabelled, cost and
    rendered. Conversations of up to ``BLOCK`` turns have one part. A longer one has several,
    whose texts in the order of part make up the whole; the numbers may have gaps. Unknown and null roles get the role that
    fits, null texts are empty, and turns with a null conv_id form one conversation.
    """
    key = ["conv_id", "turn"]
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    # Only conversations of more turns than a block may be cut; one in BLOCK turns begins one at most.
    long = checkpointed(turns.groupBy(F.col("conv_id").alias("long_id")).agg(F.count("*").alias("n")).where(F.col("n") > BLOCK).select("long_id", F.lit(True).alias("long")))
    if long.count() <= MAX_BROADCAST:  # else the turns are shuffled by conversation first
        long = F.broadcast(long)
    turns = turns.join(long, F.col("conv_id").eqNullSafe(F.col("long_id")), "left").drop("long_id")
    ordered = turns.repartitionByRange(*key).sortWithinPartitions(*key, "role", "text").withColumn("at", F.monotonically_increasing_id())
    block = F.when(F.col("long"), F.expr(f"at div {BLOCK}")).otherwise(-1)
    blocks = ordered.groupBy("conv_id", block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("at", "role", "text"))).alias("turns"))

    @F.arrow_udf("array<double>")
    def costs(lists: pa.Array) -> pa.Array:
        return pa.array([block_costs([known(r) for r in roles]).ravel() for roles in lists.to_pylist()], pa.list_(pa.float64()))

    blocks = written(blocks.select("conv_id", F.col("turns")[0]["at"].alias("first"), "turns", costs(F.col("turns.role")).alias("costs")), "chat-blocks")

    @F.arrow_udf("array<double>")
    def join_up(lists: pa.Array) -> pa.Array:
        return pa.array([joined_costs(list(map(matrix, own))).ravel() for own in lists.to_pylist()], pa.list_(pa.float64()))

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def ways(lists: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for own, start, end in zip(lists.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True):
            states = boundaries(list(map(matrix, own)), start, end)
            out.append([{"start": a, "end": b} for a, b in zip(states, states[1:], strict=False)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    # A row's first turn names it in all tables, since turns are numbered across conversations.
    stretches = (blocks.groupBy("conv_id", F.expr(f"first div {BLOCK * STRETCH}").alias("stretch"))
                 .agg(F.sort_array(F.collect_list(F.struct("first", "costs"))).alias("own"))
                 .select("conv_id", F.col("own")[0]["first"].alias("first"), "own", join_up("own.costs").alias("costs")))
    outer = (stretches.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "costs"))).alias("all"))
             .select("all", ways("all.costs", F.lit(0), F.lit(None).cast("int")).alias("ways"))
             .select(F.size("all").alias("stretches"), F.posexplode(F.arrays_zip(F.col("all.first").alias("first"), "ways")).alias("at", "way"))
             .select(F.col("way.first").alias("first"), "way.ways.*", (F.col("at") == F.col("stretches") - 1).alias("last"), (F.col("at") * STRETCH).alias("before")))
    inner = (stretches.select("first", "own").join(outer, "first")
             .select("last", "before", F.size("own").alias("n"), F.posexplode(F.arrays_zip(F.col("own.first").alias("first"), ways("own.costs", "start", "end").alias("ways"))).alias("at", "way"))
             .select(F.col("way.first").alias("first"), "way.ways.*", (F.col("before") + F.col("at")).alias("part"), (F.col("last") & (F.col("at") == F.col("n") - 1)).alias("closing")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                done, cost = repair([(t["role"], t["text"]) for t in r["turns"]], r["start"], r["end"], r["closing"])
                n = {a: sum(x[2] == a for x in done) for a in ("insert", "merge", "relabel")}
                rows.append({"conv_id": r["conv_id"], "part": r["part"], "n_turns": len(r["turns"]), "n_inserted": n["insert"], "n_merged": n["merge"],
                             "n_relabelled": n["relabel"], "cost": cost, "rendered": render(done, r["part"] == 0, r["closing"])})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("conv_id", pa.int64()), ("part", pa.int32()), *((c, pa.int64()) for c in ("n_turns", "n_inserted", "n_merged", "n_relabelled")), ("cost", pa.float64()), ("rendered", pa.string())]))

    return blocks.select("conv_id", "first", "turns").join(inner, "first").mapInArrow(
        write, "conv_id long, part int, n_turns long, n_inserted long, n_merged long, n_relabelled long, cost double, rendered string")
