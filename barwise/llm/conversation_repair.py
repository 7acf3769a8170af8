"""Repairs the turn structure of conversations with the fewest edits.

A chat template wants an optional system turn and then user and assistant in strict alternation.
Every conversation becomes a path through a small graph: nodes are (turns read, role written last),
arcs are edits with a cost. A cost pass from the end finds the optimal arcs. Of all cheapest edit
lists the one with the least audit string wins, found by prefix doubling: nodes are ranked by the
next 1, 2, 4, ... letters of their audit, together with pointers to the node that many edits on.

A conversation may hold any number of turns. Its ordered turns are cut into blocks, each solved by
itself; the blocks of one conversation exchange only their costs between roles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.frames import ASCII_SPACE
from barwise.sources.tables import written

#: Turns in one block are at most two to this power.
BLOCK_BITS = 12
#: Turns solved together in one numpy call.
TURNS_AT_ONCE = 50_000

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
FAULTS = ["none", "truncated", "blank", "duplicate"]
INITIALS = "sua"

# Roles written last: none yet, system, user, assistant.
STATES = 4
#: The state after writing the user or assistant turn that may follow.
NEXT = np.array([2, 2, 3, 2])
#: A conversation may end before its first turn or after an assistant turn.
FAR = 1 << 40
END = [0, FAR, FAR, 0]

#: Edits in the order of their letters.
EDITS = "DIKR"


def _arcs() -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state of every edit, by turn code (initial + 4 * fault), state and edit."""
    cost = np.full((4 * len(FAULTS), STATES, len(EDITS)), FAR)
    to = np.tile(np.stack([np.arange(STATES), NEXT, NEXT, NEXT], axis=1), (len(cost), 1, 1))
    for code in range(len(cost)):
        initial, fault = code % 4, FAULTS[code // 4]
        cost[code, :, 0], cost[code, :, 1] = DELETE, INSERT
        if fault in ("blank", "duplicate"):
            continue
        late = TRUNCATED if fault == "truncated" else 0
        cost[code, :, 3] = REROLE + late
        for state in range(STATES):
            if initial + 1 == NEXT[state] or (initial == 0 and state == 0):
                cost[code, state, 2], to[code, state, 2] = late, initial + 1
    return cost, to


ARC_COST, ARC_TO = _arcs()


def _with_inserts(cost: np.ndarray) -> np.ndarray:
    """The costs when turns may be inserted first. More than two in a row never pay."""
    for _ in range(2):
        cost = np.minimum(cost, cost[:, NEXT] + INSERT)
    return cost


def node_costs(codes: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """Least cost from every node to the end: (block, turns read, state).

    ``codes`` has a row for each block, filled from the right; ``goals`` has the cost of ending a
    block in each state.
    """
    n, length = codes.shape
    cost = np.empty((n, length + 1, STATES), np.int64)
    cost[:, length] = _with_inserts(goals)
    block = np.arange(n)[:, None, None]
    for i in range(length - 1, -1, -1):
        options = ARC_COST[codes[:, i]] + cost[:, i + 1][block, ARC_TO[codes[:, i]]]
        cost[:, i] = _with_inserts(options[:, :, [0, 2, 3]].min(axis=2))
    return cost


def least_paths(codes: np.ndarray, goals: np.ndarray, cost: np.ndarray, starts: np.ndarray) -> list[tuple[str, np.ndarray]]:
    """(audit, states after each edit) of the least cheapest path from each start node."""
    n, length = codes.shape
    nodes = np.arange(cost.size).reshape(cost.shape)
    edit = np.zeros(cost.shape, np.int64)  # 0 ends the path
    hop = nodes.copy()
    block, layer = np.arange(n)[:, None, None, None], np.arange(length)[None, :, None, None]
    to, ahead = ARC_TO[codes], np.array([1, 0, 1, 1])
    least = (ARC_COST[codes] + cost[block, layer + ahead, to]).argmin(axis=3)[..., None]
    edit[:, :length] = least[..., 0] + 1
    hop[:, :length] = np.take_along_axis(nodes[block, layer + ahead, to], least, axis=3)[..., 0]
    inserts = goals > cost[:, length]
    edit[:, length] = np.where(inserts, 1 + EDITS.index("I"), 0)
    hop[:, length] = np.where(inserts, nodes[:, length][:, NEXT], nodes[:, length])
    edit, hops = edit.ravel(), [hop.ravel()]

    # Edits of one node differ in their letters, so the state breaks no tie; it keeps apart
    # audits that are equal but write other roles.
    rank = edit * STATES + hops[0] % STATES
    while edit[hops[-1][starts]].any():
        reach = hops[-1]
        _, rank = np.unique(rank * (rank.max() + 1) + rank[reach], return_inverse=True)
        hops.append(reach[reach])
    _, first, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    path = starts[first][:, None]  # one path for each distinct rank
    for reach in reversed(hops):
        path = np.stack([path, reach[path]], axis=2).reshape(len(path), -1)
    letters = np.frombuffer(f" {EDITS}".encode(), np.uint8)[edit[path]]
    states = hops[0][path] % STATES
    listed = [(row[row != 32].tobytes().decode(), after[row != 32]) for row, after in zip(letters, states, strict=True)]
    return [listed[i] for i in same]


def _in_batches(codes: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of similar length together: (their places, codes filled from the right, lengths)."""
    lengths = codes.map(len).to_numpy(dtype=np.int64)
    order = np.argsort(lengths, kind="stable")
    while len(order):
        longest = max(2 * int(lengths[order[0]]), 8)
        here = order[: max(TURNS_AT_ONCE // longest, 1)]
        here = here[lengths[here] <= longest]
        order = order[len(here) :]
        size = lengths[here]
        table = np.zeros((len(here), int(size.max())), np.int64)
        for row, i in enumerate(here):
            table[row, table.shape[1] - size[row] :] = codes.iat[i]
        yield here, table, size


def _transfer(codes: pd.Series) -> pd.Series:
    """Cost of every block from each state to each state, as 16 numbers."""
    out = np.empty(len(codes), object)
    for here, table, size in _in_batches(codes):
        ends = [node_costs(table, np.tile(np.where(np.arange(STATES) == q, 0, FAR), (len(here), 1))) for q in range(STATES)]
        entry = np.stack([cost[np.arange(len(here)), table.shape[1] - size] for cost in ends], axis=2)
        for row, i in enumerate(here):
            out[i] = np.minimum(entry[row], FAR).ravel()
    return pd.Series(out)


def _goals(transfers: pd.Series) -> pd.Series:
    """For the ordered blocks of each conversation, the cost of what follows each block."""

    def backwards(blocks: list[np.ndarray]) -> list[np.ndarray]:
        goals = [np.array(END)]
        for block in blocks[:0:-1]:
            after = (np.reshape(block, (STATES, STATES)) + goals[-1]).min(axis=1)
            goals.append(np.minimum(after, FAR))
        return goals[::-1]

    return transfers.map(backwards)


def _exits(codes: pd.Series, goals: pd.Series) -> pd.Series:
    """The state in which each block is left, for each state in which it may be entered."""
    out = np.empty(len(codes), object)
    for here, table, size in _in_batches(codes):
        goal = np.stack(goals.iloc[here].tolist())
        cost = node_costs(table, goal)
        first = (np.arange(len(here)) * cost.shape[1] + table.shape[1] - size) * STATES
        paths = least_paths(table, goal, cost, (first[:, None] + np.arange(STATES)).ravel())
        left = [states[-1] if len(states) else k % STATES for k, (_, states) in enumerate(paths)]
        for row, i in enumerate(here):
            out[i] = left[row * STATES : (row + 1) * STATES]
    return pd.Series(out)


def _entries(exits: pd.Series) -> pd.Series:
    """The state in which each of a conversation's ordered blocks is entered."""

    def forwards(blocks: list[np.ndarray]) -> list[int]:
        states = [0]
        for block in blocks[:-1]:
            states.append(int(block[states[-1]]))
        return states

    return exits.map(forwards)


def _solve(codes: pd.Series, places: pd.Series, goals: pd.Series, entries: pd.Series) -> pd.DataFrame:
    """Cost, audit and edits of every block. An edit has the place of its turn and the role it writes."""
    out: list[tuple] = [()] * len(codes)
    for here, table, size in _in_batches(codes):
        goal = np.stack(goals.iloc[here].tolist())
        cost = node_costs(table, goal)
        row = np.arange(len(here))
        entry = entries.iloc[here].to_numpy()
        start = (row * cost.shape[1] + table.shape[1] - size) * STATES + entry
        for k, (audit, states) in enumerate(least_paths(table, goal, cost, start)):
            left = states[-1] if len(states) else entry[k]
            turn = iter(places.iat[here[k]])
            edits = [
                {"edit": e, "place": None if e == "I" else next(turn), "role": ("", "system", "user", "assistant")[s]}
                for e, s in zip(audit, states, strict=True)
            ]
            out[here[k]] = (int(cost.reshape(-1)[start[k]] - goal[k][left]), audit, edits)
    return pd.DataFrame(out, columns=["cost", "audit", "edits"])


def _udf(function: Callable, kind: str) -> Callable[..., Column]:
    return F.pandas_udf(function, kind)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with ``place``, which orders those of a conversation, and their ``fault``.

    Turns are ordered by ``turn`` (missing ones first), then role and text. A missing role or text
    counts as one space. The first fault counts: blank (nothing but white space), duplicate (role and text
    seen earlier), truncated (no full stop, exclamation or question mark at the end).
    """
    role, text = F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    sorted_turns = (
        turns.select("conv_id", "turn", role, text)
        .repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id())
    )
    placed = written(sorted_turns, "ordered-turns")
    end = F.right(F.rtrim("text", F.lit(ASCII_SPACE)), F.lit(1))
    firsts = placed.groupBy("conv_id", F.md5(F.concat_ws("\n", "role", "text")).alias("said")).agg(F.min("place").alias("first"))
    firsts = firsts.select("first")
    fault = F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("none")
    return placed.join(firsts, placed["place"] == firsts["first"], "left").select(*placed.columns, fault.alias("fault"))


def repair(turns: DataFrame, block_bits: int = BLOCK_BITS) -> tuple[DataFrame, DataFrame]:
    """Conversations and their repaired turns, from (conv_id, turn, role, text).

    The first table has a row for each conversation: its faults, role pairs out of order, gaps in
    the turn numbers, the cost and the audit. The second has the turns that remain, ordered by
    ``block`` and ``step``, with ``edit``, ``role`` and ``text``. Turns without a ``conv_id`` form
    one conversation; other columns are ignored; an empty table gives two empty ones.
    """
    placed = written(ordered_turns(turns), "faulty-turns")
    initial = F.coalesce(F.nullif(F.instr(F.lit(INITIALS), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    code = (initial + 4 * (F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1)).cast("int")
    turn = F.struct("place", code.alias("code"))
    blocks = (
        placed.groupBy("conv_id", F.shiftrightunsigned("place", block_bits).alias("block"))
        .agg(F.sort_array(F.collect_list(turn)).alias("rows"), *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS[1:]])
        .select("conv_id", "block", F.col("rows")[0]["place"].alias("start"), F.col("rows.place").alias("places"), F.col("rows.code").alias("codes"), *FAULTS[1:])
    )
    # One row for each block, so these windows hold a small fraction of a conversation's turns.
    of_conversation = Window.partitionBy("conv_id")
    last = F.lag(F.element_at("codes", -1)).over(of_conversation.orderBy("start"))
    blocks = written(blocks.withColumns({"blocks": F.count("*").over(of_conversation), "before": last}), "conversation-blocks")

    several = blocks.where("blocks > 1")
    costs = several.select("conv_id", "start", _udf(_transfer, "array<long>")("codes").alias("found"))
    ways = written(_along(costs, _goals, "array<array<long>>", "goal"), "block-goals")
    exits = several.join(ways, "start").select("conv_id", "start", _udf(_exits, "array<int>")("codes", "goal").alias("found"))
    ways = ways.join(_along(exits, _entries, "array<int>", "entry"), "start")

    goal = F.coalesce("goal", F.array(*[F.lit(c).cast("long") for c in END])).alias("goal")
    met = blocks.join(ways, "start", "left").select(*blocks.columns, goal, F.coalesce("entry", F.lit(0)).alias("entry"))
    solve = _udf(_solve, "cost long, audit string, edits array<struct<edit string, place long, role string>>")
    solved = written(met.select("*", solve("codes", "places", "goal", "entry").alias("found")).drop("places", "goal", "entry"), "repaired-blocks")

    pairs = F.zip_with(F.concat(F.array("before"), "codes"), "codes", lambda a, b: ~F.concat(a % 4, b % 4).isin("01", "12", "21"))
    summary = solved.withColumn("illegal", F.size(F.filter(pairs, lambda bad: bad))).groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
        F.sum("found.cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("start", "found.audit")))["audit"], "").alias("audit"),
    )
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    numbers = placed.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"))
    summary = summary.join(numbers.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")

    edits = solved.select("conv_id", F.col("start").alias("block"), F.posexplode("found.edits").alias("step", "e")).where("e.edit <> 'D'")
    said = placed.select("place", F.col("role").alias("_role"), "text")
    kept = edits.join(said, F.col("e.place") == F.col("place"), "left")
    role = F.when(F.col("e.edit") == "K", F.col("_role")).otherwise(F.col("e.role"))
    return summary, kept.select("conv_id", "block", "step", "e.edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _along(found: DataFrame, function: Callable, kind: str, name: str) -> DataFrame:
    """Apply ``function`` to what was found for the ordered blocks of each conversation."""
    chains = found.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", "found"))).alias("chain"))
    return chains.select(F.inline(F.arrays_zip(F.col("chain.start").alias("start"), _udf(function, kind)("chain.found").alias(name)))).toDF("start", name)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 of the ``role:text`` lines of each conversation.

    A SHA-256 is sequential, so one task reads the turns of a conversation, in a stream.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, new, line in zip(batch["conv_id"], batch["first"], batch["line"], strict=True):
                if new:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(f"\n{line}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"], dtype=object)
        if state is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["conv_id", "repaired_sha256"], dtype=object)

    # As text, since pandas would turn numbers beside missing ones into floats.
    lines = turns.select(F.col("conv_id").cast("string"), "block", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    in_order = Window.partitionBy("conv_id").orderBy("block", "step")
    streamed = lines.select("conv_id", F.lag("step").over(in_order).isNull().alias("first"), "line")
    digests = streamed.mapInPandas(digest, "conv_id string, repaired_sha256 string")
    return digests.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
