"""Cheapest edits that bring a conversation into a legal order of roles.

The lattice has a node for every number of rows read and every state of the order: nothing said,
the system has spoken, the user has spoken, the assistant has spoken.  An edit leads from node to
node.  Two searches run towards each other, one from the start and one from the legal ends.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 1, 2, 5, 5
#: What a row is to the search: its role's initial, in upper case if the text is cut off.
OTHER_ROLE, MUST_GO = "o", "x"

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
WANTED = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
SPOKEN = {"u": USER, "a": ASSISTANT}
ENDS = (NOTHING, ASSISTANT)

Node = tuple[int, int]


def row_edits(row: str, state: int) -> list[tuple[str, int, int]]:
    """Edits (letter, cost, next state) that read a row in a state."""
    edits = [(DELETE, DELETE_COST, state)]
    if row != MUST_GO:
        extra, role, wanted = TRUNCATED_COST * row.isupper(), row.lower(), WANTED[state]
        if role == "s" and state == NOTHING:
            edits.append((KEEP, KEEP_COST + extra, SYSTEM))
        if role == wanted:
            edits.append((KEEP, KEEP_COST + extra, SPOKEN[wanted]))
        else:
            edits.append((REROLE, REROLE_COST + extra, SPOKEN[wanted]))
    return edits


FORWARD = {(row, state): row_edits(row, state) for row in "suaoSUAO" + MUST_GO for state in range(4)}
INSERTS = {state: (INSERT, INSERT_COST, SPOKEN[WANTED[state]]) for state in range(4)}
BACKWARD = {row: {state: [(cost, before) for before in range(4) for _, cost, after in FORWARD[row, before] if after == state]
                  for state in range(4)} for row in "suaoSUAO" + MUST_GO}
INSERTS_BACK = {state: [before for before in range(4) if INSERTS[before][2] == state] for state in range(4)}


def edits_from(rows: str, node: Node):
    """Edits (letter, cost, next node) that lead on from a node."""
    at, state = node
    letter, cost, after = INSERTS[state]
    yield letter, cost, (at, after)
    if at < len(rows):
        for letter, cost, after in FORWARD[rows[at], state]:
            yield letter, cost, (at + 1, after)


def edits_to(rows: str, node: Node):
    """Costs and nodes of the edits that lead to a node."""
    at, state = node
    for before in INSERTS_BACK[state]:
        yield INSERT_COST, (at, before)
    if at:
        for cost, before in BACKWARD[rows[at - 1]][state]:
            yield cost, (at - 1, before)


def search(rows: str) -> tuple[int, dict[Node, int], dict[Node, int]]:
    """The least cost, and the cost of every node that either search has finished.

    The searches go on until their next costs add up to more than the best crossing.  By then
    each node of every cheapest way has been finished from one side or the other.
    """
    ahead, back = {(0, NOTHING): 0}, {(len(rows), end): 0 for end in ENDS}
    heaps = [[(0, node) for node in sorted(costs)] for costs in (ahead, back)]
    finished: tuple[dict, dict] = ({}, {})
    best = min((back[n] for n in ahead if n in back), default=float("inf"))
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, node = heappop(heaps[side])
        if node in finished[side]:
            continue
        finished[side][node] = cost
        known, other = (ahead, back) if side == 0 else (back, ahead)
        steps = ((c, n) for _, c, n in edits_from(rows, node)) if side == 0 else edits_to(rows, node)
        for step, following in steps:
            total = cost + step
            if total < known.get(following, float("inf")):
                known[following] = total
                heappush(heaps[side], (total, following))
                if following in other:
                    best = min(best, total + other[following])
    # Where the searches begin, costs are known from the outset.
    return int(best), {(0, NOTHING): 0, **finished[0]}, {**{(len(rows), end): 0 for end in ENDS}, **finished[1]}


def cheapest_audit(rows: str) -> tuple[int, str]:
    """The least cost and the edits' letters; among equally cheap ones those that come first in ASCII order.

    From all crossings of the two searches, cheapest ways are traced back to the start.  A walk
    along them then takes the smallest letter at each step.  A letter leads to one node only and no
    audit begins with another one as cheap, so the walk needs no look ahead.
    """
    best, ahead, back = search(rows)
    crossing = [u for u, cost in ahead.items()
                if cost + back.get(u, best + 1) == best or any(cost + step + back.get(v, best + 1) == best for _, step, v in edits_from(rows, u))]
    cheap, left = set(crossing), crossing
    while left:
        node = left.pop()
        for step, before in edits_to(rows, node):
            if before not in cheap and before in ahead and ahead[before] + step == ahead[node]:
                cheap.add(before)
                left.append(before)
    node, cost, letters = (0, NOTHING), 0, []
    while not (node[0] == len(rows) and node[1] in ENDS and cost == best):
        letter, cost, node = min((letter, cost + step, v) for letter, step, v in edits_from(rows, node)
                                 if cost + step + back.get(v, best + 1) == best or (v in cheap and cost + step == ahead[v]))
        letters.append(letter)
    return best, "".join(letters)


def repaired_turns(rows: str, audit: str) -> tuple[list[int], list[str | None]]:
    """For each turn that an audit leaves: the row it comes from (-1 if inserted), and its new role if that is changed."""
    sources, roles, at, state = [], [], 0, NOTHING
    for letter in audit:
        if letter == DELETE:
            at += 1
            continue
        system = letter == KEEP and rows[at].lower() == "s"
        wanted = WANTED[state]
        state = SYSTEM if system else SPOKEN[wanted]
        sources.append(-1 if letter == INSERT else at)
        roles.append(None if letter == KEEP else {"u": "user", "a": "assistant"}[wanted])
        at += letter != INSERT
    return sources, roles


@lru_cache(maxsize=50_000)
def _remembered(rows: str) -> tuple:
    cost, audit = cheapest_audit(rows)
    return (cost, audit, *repaired_turns(rows, audit))


def repair(rows: str) -> tuple[int, str, list[int], list[str | None]]:
    """Cost, audit, sources and new roles of the cheapest repair.  Short conversations, which repeat a lot, are remembered."""
    return _remembered(rows) if len(rows) <= 32 else _remembered.__wrapped__(rows)
