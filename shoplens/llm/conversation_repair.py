"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Damaged ones are mended by keeping, re-labelling, deleting and inserting turns.

Spark gathers each conversation's turns in order and encodes every turn by what matters for the
decision: its role, whether it is blank or cut off, and a hash to find repeats. Tasks then solve
many conversations at once. Working back from the last turn, every place in a conversation gets
its lowest remaining cost. The edits that keep to it are ranked by the audit they begin: by one
letter, then by two, four and so on, while pointers to what follows double their reach. The
least first edit starts the audit, and the pointers spell the rest. Spark writes the mended text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP_COST, RELABEL_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 0, 2, 3, 2, 1
#: Edits in the order of their letters; the end of an audit comes before all of them.
EDITS = "DIKR"
DELETE, INSERT, KEEP, RELABEL = range(4)

#: Faults that a turn shows by itself.
BLANK, CUT_OFF = 1, 2

#: What a conversation may have reached: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role codes are those of the turns above; 0 stands for any other role.
_KEPT = np.array([  # by role and what was reached before: what is reached by keeping the turn, or -1
    [-1, -1, -1, -1],
    [SYSTEM, -1, -1, -1],
    [USER, USER, -1, USER],
    [-1, -1, ASSISTANT, -1]])
#: What is reached by a turn whose role can be chosen.
_CHOSEN = np.array([USER, USER, ASSISTANT, USER])
_SOUND_PAIRS = np.zeros((4, 4), dtype=bool)
_SOUND_PAIRS[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True
_FAR = 1 << 29
#: Places of a group of conversations that are solved together.
_CELLS = 1 << 18

_PLAN_DDL = ("struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,"
             "turns:array<struct<source:int,role:string>>>")
_PLAN = pa.struct([
    *[(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
    ("turns", pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())])))])


def _groups(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of conversations of similar length, few enough to be solved in one table."""
    order = np.argsort(lengths, kind="stable")
    start = 0
    for end in range(1, len(order) + 1):
        if end == len(order) or (end + 1 - start) * (lengths[order[end]] + 1) > _CELLS:
            yield order[start:end]
            start = end


def _remaining(role: np.ndarray, must_go: np.ndarray, cut_off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest cost from each place on, and the cost of each edit there when the best ones follow.

    A place is a conversation, a number of turns passed and what was reached. The turns of all
    conversations are aligned to the last one.
    """
    n, width = role.shape
    best = np.full((n, width + 1, 4), _FAR, dtype=np.int32)
    cost = np.full((n, width + 1, 4, 4), _FAR, dtype=np.int32)
    best[:, width, [NOTHING, ASSISTANT]] = 0
    rows = np.arange(n)[:, None]
    for at in range(width, -1, -1):
        here = best[:, at]
        if at < width:
            after = best[:, at + 1]
            lasting = np.where(must_go[:, at], _FAR, cut_off[:, at] * CUT_OFF_COST)[:, None]
            reached = _KEPT[role[:, at]]
            cost[:, at, :, DELETE] = DELETE_COST + after
            cost[:, at, :, KEEP] = np.where(reached < 0, _FAR, KEEP_COST + lasting + after[rows, reached])
            cost[:, at, :, RELABEL] = RELABEL_COST + lasting + after[:, _CHOSEN]
            np.minimum(_FAR, cost[:, at].min(axis=2), out=here)
        for _ in range(2):  # no more than a user and an assistant turn are missing at one place
            np.minimum(here, INSERT_COST + here[:, _CHOSEN], out=here)
        cost[:, at, :, INSERT] = INSERT_COST + here[:, _CHOSEN]
    return best, cost


def _least_audits(role: np.ndarray, starts: np.ndarray, best: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """For each conversation, the edits of its cheapest audit, the least of several; -1 after the end."""
    n, width = role.shape
    used = np.arange(width + 1) >= starts[:, None]
    optimal = (cost == best[..., None]) & (best < _FAR)[..., None] & used[..., None, None]
    who, at, state, edit = np.nonzero(optimal)
    node = np.zeros(optimal.shape, dtype=np.int32)  # node 0 is the end
    node[optimal] = np.arange(1, len(who) + 1)
    # Edits at one place have different letters, so one letter settles which of them follows.
    first = np.take_along_axis(node, optimal.argmax(axis=3)[..., None], axis=3)[..., 0]
    reached = np.select(
        [edit == DELETE, edit == KEEP], [state, _KEPT[role[who, np.minimum(at, width - 1)], state]], _CHOSEN[state])
    follows = np.concatenate([[0], first[who, at + (edit != INSERT), reached]])
    letters = np.concatenate([[-1], edit])

    rank, pointers = letters + 1, [follows]
    while follows.any():
        rank = np.unique(rank * (rank.max() + 1) + rank[follows], return_inverse=True)[1]
        follows = follows[follows]
        pointers.append(follows)
    begins = node[np.arange(n), starts, NOTHING]
    least = np.where(begins > 0, rank[begins], len(rank)).argmin(axis=1)
    path = begins[np.arange(n), least][:, None]
    for follows in pointers:
        path = np.concatenate([path, follows[path]], axis=1)
    return letters[path]


def _mended(edits: np.ndarray) -> tuple[str, list[dict]]:
    """The audit, and for each turn that it leaves its number in the source and its new role, if any."""
    edits = edits[edits >= 0]
    lasting = edits != DELETE
    source = np.cumsum(edits != INSERT) - 1
    # Users and assistants alternate, after a system turn when the number of turns is odd.
    by_user = (np.cumsum(lasting) - 1 - lasting.sum() % 2) % 2 == 0
    turns = [
        {"source": None if edit == INSERT else place,
         "role": None if edit == KEEP else "user" if user else "assistant"}
        for edit, place, user in zip(edits[lasting].tolist(), source[lasting].tolist(), by_user[lasting].tolist())]
    return "".join(EDITS[edit] for edit in edits), turns


def _plans(lengths: np.ndarray, role: np.ndarray, fault: np.ndarray, said: np.ndarray) -> list[dict]:
    """One plan per conversation. The arrays hold the turns of all of them, one after another."""
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((said, owner))  # stable, so the first of equal turns stays in front
    same = (said[order[1:]] == said[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    repeated = np.zeros(len(said), dtype=bool)
    repeated[order[1:][same]] = True
    blank = fault == BLANK
    duplicate = repeated & ~blank
    cut_off = (fault == CUT_OFF) & ~duplicate
    illegal = np.zeros(len(said), dtype=bool)
    illegal[1:] = (owner[1:] == owner[:-1]) & ~_SOUND_PAIRS[role[:-1], role[1:]]
    counts = {name: np.bincount(owner, weights=x, minlength=len(lengths)).astype(int).tolist() for name, x in {
        "blank": blank, "duplicate": duplicate, "truncated": cut_off, "illegal": illegal}.items()}

    plans: list[dict] = [{}] * len(lengths)
    for group in _groups(lengths):
        width = lengths[group].max()
        starts = width - lengths[group]
        places = np.maximum(ends[group][:, None] - width + np.arange(width), 0)
        best, cost = _remaining(role[places], (blank | duplicate)[places], cut_off[places])
        audits = _least_audits(role[places], starts, best, cost)
        lowest = best[np.arange(len(group)), starts, NOTHING].tolist()
        for number, total, edits in zip(group.tolist(), lowest, audits):
            audit, turns = _mended(edits)
            plans[number] = {
                **{name: count[number] for name, count in counts.items()},
                "cost": total, "audit": audit, "turns": turns}
    return plans


def _plan(coded: pa.Array) -> pa.Array:
    turns = coded.flatten()
    lengths = coded.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return pa.array(_plans(lengths, *[
        turns.field(name).to_numpy(zero_copy_only=False) for name in ("role", "fault", "said")]), type=_PLAN)


def _coded(role: Column, text: Column) -> Column:
    """What the plan needs to know of a turn."""
    initial, plain = F.substring(role, 1, 1), F.rtrim(text, F.lit(" \t\n\v\f\r"))
    return F.struct(
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT)
        .otherwise(0).alias("role"),
        F.when(plain == "", BLANK).when(F.right(plain, F.lit(1)).isin(".", "!", "?"), 0)
        .otherwise(CUT_OFF).alias("fault"),
        F.xxhash64(role, text).alias("said"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that mend it, and the mended turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Each turn's first
    fault counts: ``blank`` (white space only), ``duplicate`` (role and text seen earlier, told
    by a 64-bit hash) or ``truncated`` (no closing ``.``, ``!`` or ``?``). ``illegal`` counts
    neighbours that may not follow each other, ``gaps`` the missing turn numbers.

    A sound conversation is empty or has an optional system turn, then pairs of user and
    assistant, told by the first letters of the roles. Edits are Keep (free), Relabel as user or
    assistant (2), Delete (3, the only one for blank and duplicate turns) and Insert an empty
    user or assistant turn (2); each truncated turn that stays adds 1. ``audit`` has the edits'
    letters in order (K, R, D, I); of several cheapest ones it is the first by ASCII order.
    ``repaired`` lists role and text of the mended turns.

    Null roles and texts count as empty; a null turn number comes first and is in no gap; rows
    that repeat a number are ordered by role and text. Rows without ``conv_id`` belong to no
    conversation and are left out. No rows give an empty result. A conversation is held in one
    row, as its repaired form is.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    gathered = (
        turns.where("conv_id is not null")
        .select("conv_id", F.struct(
            "turn", role.alias("role"), text.alias("text"), _coded(role, text).alias("coded")).alias("said"))
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
        .withColumn("plan", F.arrow_udf(_plan, _PLAN_DDL)(F.col("said.coded")))
    )
    numbers = F.array_distinct(F.array_compact("said.turn"))

    def mended(turn: Column) -> Column:
        source = F.get("said", turn["source"])
        return F.struct(F.coalesce(turn["role"], source["role"]).alias("role"),
                        F.coalesce(source["text"], F.lit("")).alias("text"))

    return gathered.select(
        "conv_id",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
        .alias("gaps"),
        "plan.blank", "plan.duplicate", "plan.truncated", "plan.illegal", "plan.cost", "plan.audit",
        F.transform("plan.turns", mended).alias("repaired"))
