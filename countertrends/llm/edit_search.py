"""The cheapest edits that make a conversation well formed, by iterative-deepening A*.

Each row is one character: ``s``, ``u`` or ``a`` for the roles system, user
and assistant, ``?`` for others, in upper case (``!`` for others) where the
text is cut off, and ``x`` where the row has to go.  The result lists edits:
``D`` delete, ``I`` insert, ``K`` keep, ``R`` change the role.  Kept and
changed rows must give system at most once, at the start, then pairs of user
and assistant; a system turn alone isn't enough.
"""

from __future__ import annotations

from functools import lru_cache

COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
CUT_OFF = 3  # for each such row that isn't deleted
BLOCK = 48   # rows searched at once

START, OPENED, ASKED, ANSWERED = range(4)
NEXT = {START: ("u", ASKED), OPENED: ("u", ASKED), ASKED: ("a", ANSWERED), ANSWERED: ("u", ASKED)}
COMPLETE = (START, ANSWERED)


def _least_costs(rows: str) -> list[int]:
    """From each row on, what any repair costs at least.

    Rows that must go count 4, cut-off rows 3.  Of two rows in a row with
    the same role, one must change or something must come between them; that
    costs 1 more at least if one is cut off, and 3 otherwise.
    """
    least, extra = [0], [0]
    follower: tuple[int, str] | None = None  # the next row that may stay: how many rows lie from it on, and what it is
    for n, row in enumerate(reversed(rows), 1):
        fixed = COSTS["D"] if row == "x" else CUT_OFF if row < "a" and row != "?" else 0
        more = extra[-1]
        if row in "?!":
            more += 3 if row == "?" else 1
        elif row != "x" and follower and follower[1].lower() == row.lower():
            more = max(more, extra[follower[0] - 1] + (3 if row.islower() and follower[1].islower() else 1))
        if row != "x":
            follower = n, row
        least.append(least[-1] + fixed)
        extra.append(more)
    return [a + b for a, b in zip(reversed(least), reversed(extra))]


@lru_cache(maxsize=50_000)
def _search(rows: str, entry: int, exits: tuple[int, ...], last: bool) -> tuple[int, str] | None:
    """Cost and edits that lead from one state to one of ``exits``; inserts after the final row only if ``last``."""
    least = _least_costs(rows)
    needed: dict[tuple[int, int], int] = {}  # failed states, with the budget that each needs at least

    def steps(at: int, state: int):
        role, then = NEXT[state]
        more = at < len(rows)
        if more:
            yield "D", COSTS["D"], at + 1, state
        if more or last:
            yield "I", COSTS["I"], at, then
        if more and rows[at] != "x":
            row = rows[at].lower()
            cut_off = 0 if row == rows[at] and row != "!" else CUT_OFF
            if row == role:
                yield "K", cut_off, at + 1, then
            elif row == "s" and state == START:
                yield "K", cut_off, at + 1, OPENED
            yield "R", COSTS["R"] + cut_off, at + 1, then

    def walk(at: int, state: int, budget: int) -> str | None:
        if at == len(rows) and state in exits:
            return ""
        lowest = None
        for edit, cost, then_at, then in steps(at, state):
            need = cost + needed.get((then_at, then), least[then_at])
            if need <= budget:
                found = walk(then_at, then, budget - cost)
                if found is not None:
                    return edit + found
                need = cost + needed[then_at, then]
            lowest = need if lowest is None else min(lowest, need)
        needed[at, state] = budget + COSTS["D"] * len(rows) + 7 if lowest is None else lowest
        return None

    budget = least[0]
    while budget <= COSTS["D"] * len(rows) + 2 * COSTS["I"]:  # all rows deleted, and a pair inserted
        found = walk(0, entry, budget)
        if found is not None:
            return budget, found
        budget = needed[0, entry]
    return None


def cheapest_edits(rows: str) -> str:
    """The cheapest edits of a conversation, the first in ASCII order on ties.

    Long conversations are searched block by block, from each state to each
    other one, and only the best edits up to each state are carried on.
    Any state can do what another does for 7 more at most, an insert and a
    delete, so edits that cost more than that above the best are given up.
    """
    best = {START: (0, "")}
    final = max(0, len(rows) - 1) // BLOCK * BLOCK
    for at in range(0, final, BLOCK):
        reached: dict[int, tuple[int, str]] = {}
        for state in NEXT:
            found = [(cost + more[0], edits + more[1]) for entry, (cost, edits) in best.items()
                     if state >= min(entry, ASKED) and (more := _search(rows[at:at + BLOCK], entry, (state,), False))]
            if found:
                reached[state] = min(found)
        bound = min(reached.values())[0] + COSTS["I"] + COSTS["D"]
        best = {state: found for state, found in reached.items() if found[0] <= bound}
    return min((cost + more[0], edits + more[1]) for entry, (cost, edits) in best.items()
               if (more := _search(rows[final:], entry, COMPLETE, True)))[1]
