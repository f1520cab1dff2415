"""Finding which answers of an inconsistent row are wrong.

A set of consistency rules is given as data. Answers that contradict each other
need not all be wrong, so the fewest whose change makes the row consistent are
looked for. That is a smallest set of columns that meets every broken rule,
provided that the rules are complete: whatever follows from several rules
together is a rule of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A condition that the named columns of a row must meet; NULL counts as met."""

    columns: tuple[str, ...]
    holds: Column


def broken_rules(rules: Sequence[Rule]) -> Column:
    """The rules that a row breaks, as a number with one bit for each; 0 for a consistent row."""
    return reduce(Column.__add__, [F.when(~rule.holds, 1 << i).otherwise(0) for i, rule in enumerate(rules)])


def _smallest_meeting(groups: Sequence[tuple[str, ...]]) -> list[list[str]]:
    """All smallest sets of columns that have at least one column in every group."""
    columns = sorted({column for group in groups for column in group})
    for size in range(len(columns) + 1):
        found = [list(c) for c in combinations(columns, size) if all(set(c) & set(group) for group in groups)]
        if found:
            return found
    return []


def smallest_sets(broken: str, rules: Sequence[Rule]) -> Column:
    """All smallest sets of columns whose change can make the row meet every rule.

    ``broken`` names the column with the row's :func:`broken_rules`. Sets and
    the names in them are in ascending order; a consistent row gives one empty
    set. Columns of broken one-column rules are in every set. What is left
    depends only on which groups of columns still contradict each other, so it
    is worked out once for each combination of groups, when the plan is built,
    and looked up by the rows.
    """
    members: dict[tuple[str, ...], int] = {}
    for i, rule in enumerate(rules):
        group = tuple(sorted(rule.columns))
        members[group] = members.get(group, 0) | 1 << i

    def hit(group: tuple[str, ...]) -> Column:
        return F.col(broken).bitwiseAND(F.lit(members[group])) != 0

    groups = sorted(group for group in members if len(group) > 1)
    forced = F.array_compact(F.array(*[F.when(hit(group), F.lit(group[0])) for group in members if len(group) == 1]))
    pattern = F.lit(0)
    for place, group in enumerate(groups):
        settled = [hit((column,)) for column in group if (column,) in members]
        still = reduce(lambda open_still, done: open_still & ~done, settled, hit(group))
        pattern = pattern + F.when(still, 1 << place).otherwise(0)
    answers = []
    for number in range(1 << len(groups)):
        sets = _smallest_meeting([group for place, group in enumerate(groups) if number >> place & 1])
        answers.append(F.array(*[F.array(*map(F.lit, s)).cast("array<string>") for s in sets]))
    rest = F.element_at(F.array(*answers), pattern + 1)
    return F.array_sort(F.transform(rest, lambda s: F.array_sort(F.concat(s, forced))))
