"""Minimum-cost repair of conversation role sequences using generalized LR (GLR) parsing.

All candidate edit sequences are parsed together on one graph-structured stack (Tomita, 1985).
Besides shifting a row unchanged, a parser head may delete it, substitute its role, or insert a
missing role. Heads with the same top state are merged: their predecessor sets are unioned, and the
minimum ``(cost, audit)`` is kept. This preserves optimality, because in this grammar the top state
alone determines what may follow.
"""

from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple

# Terminal symbols: the initials of system, user and assistant.
ROLES = "sua"

RULES = (
    ("goal", ("conversation", "end")),
    ("conversation", ()),
    ("conversation", ("exchanges",)),
    ("conversation", ("s", "exchanges")),
    ("exchanges", ("exchange",)),
    ("exchanges", ("exchanges", "exchange")),
    ("exchange", ("u", "a")),
)

# The roles that an edit may substitute or insert.
ROLE_NAMES = {"u": "user", "a": "assistant"}

DELETE, INSERT, KEEP, REROLE = "DIKR"

START_STATE = 0


class EditCosts(NamedTuple):
    """The cost of each edit operation and the penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Repair(NamedTuple):
    """An edit sequence: its total cost, operation codes and resulting role initials."""

    cost: int = 0
    audit: str = ""
    roles: str = ""

    def then(self, cost: int, audit: str, roles: str) -> "Repair":
        return Repair(self.cost + cost, self.audit + audit, self.roles + roles)


class _Vertex(NamedTuple):
    state: int
    below: frozenset["_Vertex"]


# A row's role initial and the penalty for retaining the row (None if it must be deleted).
Token = tuple[str, int | None]

_Heads = dict[int, tuple[_Vertex, Repair]]


class RoleParser:
    """Repairs conversations, whole or in consecutive segments."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._moves, self._reductions = _build_lr0_automaton()
        # Memoize, since stacks and most short conversations have only a few distinct shapes.
        self._shift = lru_cache(maxsize=None)(self._shift)
        self.repair = lru_cache(maxsize=1024)(self.repair)
        self._tops = self._stack_for_each_state()
        self.endings = {state: self._ending(top) for state, top in self._tops.items()}

    def repair(self, tokens: tuple[Token, ...]) -> Repair:
        """Return the minimum-cost repair of a complete conversation."""
        reachable = self.advance(START_STATE, tokens)
        return min(
            repair.then(*self.endings[state]) for state, repair in reachable.items()
        )

    def advance(self, state: int, tokens: Sequence[Token]) -> dict[int, Repair]:
        """Parse ``tokens`` from ``state`` and return each reachable state's minimum-cost repair."""
        heads = {state: (self._tops[state], Repair())}
        for input_role, penalty in tokens:
            shifts = []
            if penalty is not None:
                other_roles = (role for role in ROLE_NAMES if role != input_role)
                shifts = [
                    (penalty + self._costs.rerole, REROLE, role) for role in other_roles
                ]
                shifts.append((penalty, KEEP, input_role))
            prev_heads, heads = self._with_inserts(heads), {}
            for top, repair in prev_heads.values():
                _merge_head(heads, top, repair.then(self._costs.delete, DELETE, ""))
                for cost, edit, role in shifts:
                    for shifted in self._shift(top, role):
                        _merge_head(heads, shifted, repair.then(cost, edit, role))
        return {state: repair for state, (_, repair) in heads.items()}

    def _stack_for_each_state(self) -> dict[int, _Vertex]:
        tops = {}
        pending = [_Vertex(START_STATE, frozenset())]
        while pending:
            top = pending.pop()
            if top.state not in tops:
                tops[top.state] = top
                pending += (
                    shifted for role in ROLES for shifted in self._shift(top, role)
                )
        return tops

    def _with_inserts(self, heads: _Heads) -> _Heads:
        pending = list(heads)
        while pending:
            top, repair = heads[pending.pop()]
            for role in ROLE_NAMES:
                for shifted in self._shift(top, role):
                    if _merge_head(
                        heads, shifted, repair.then(self._costs.insert, INSERT, role)
                    ):
                        pending.append(shifted.state)
        return heads

    def _ending(self, top: _Vertex) -> Repair:
        """Return the minimum-cost insertions needed to complete a conversation from this stack."""
        heads = self._with_inserts({top.state: (top, Repair())})
        return min(
            repair for vertex, repair in heads.values() if self._shift(vertex, "end")
        )

    def _shift(self, top: _Vertex, terminal: str) -> list[_Vertex]:
        """Apply all reductions on every path, shift ``terminal`` and return the new stack tops."""
        tops = [top]
        for vertex in tops:
            for lhs, rhs in self._reductions[vertex.state]:
                bases = {vertex}
                for _ in rhs:
                    bases = {
                        predecessor for base in bases for predecessor in base.below
                    }
                tops += (
                    new_top for new_top in self._push(bases, lhs) if new_top not in tops
                )
        return self._push(tops, terminal)

    def _push(self, bases: Iterable[_Vertex], symbol: str) -> list[_Vertex]:
        predecessors: dict[int, set[_Vertex]] = {}
        for base in bases:
            if symbol in self._moves[base.state]:
                predecessors.setdefault(self._moves[base.state][symbol], set()).add(
                    base
                )
        return [
            _Vertex(state, frozenset(vertices))
            for state, vertices in predecessors.items()
        ]


def _merge_head(heads: _Heads, top: _Vertex, repair: Repair) -> bool:
    """Merge a head into ``heads`` and return whether it is the new best for its state."""
    if top.state not in heads:
        heads[top.state] = top, repair
        return True
    existing, best = heads[top.state]
    if not top.below <= existing.below:
        existing = _Vertex(top.state, top.below | existing.below)
    heads[top.state] = existing, min(repair, best)
    return repair < best


def _build_lr0_automaton() -> tuple[list[dict[str, int]], list[list[tuple]]]:
    """Build the transitions and reductions of each LR(0) state.

    Conflicts are left unresolved because the GLR stack can fork.
    """

    def closure(items: list[tuple]) -> list[tuple]:
        for _, rhs, dot in items:
            predicted = (
                (lhs, rule_rhs, 0)
                for lhs, rule_rhs in RULES
                if (lhs,) == rhs[dot : dot + 1]
            )
            items += [item for item in predicted if item not in items]
        return sorted(items)

    states, transitions, reductions = [closure([(*RULES[0], 0)])], [], []
    for items in states:
        kernels: dict[str, list[tuple]] = {}
        for lhs, rhs, dot in items:
            if dot < len(rhs):
                kernels.setdefault(rhs[dot], []).append((lhs, rhs, dot + 1))
        targets = {symbol: closure(kernel) for symbol, kernel in kernels.items()}
        states += (target for target in targets.values() if target not in states)
        transitions.append(
            {symbol: states.index(target) for symbol, target in targets.items()}
        )
        reductions.append([(lhs, rhs) for lhs, rhs, dot in items if dot == len(rhs)])
    return transitions, reductions
