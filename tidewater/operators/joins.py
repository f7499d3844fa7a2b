"""Joins under a named strategy, with a check that the plan follows it."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Join strategies that can be requested, and the physical operator each one must produce.
STRATEGY_OPERATORS = {
    "broadcast": "BroadcastHashJoin",
    "merge": "SortMergeJoin",
    "shuffle_hash": "ShuffledHashJoin",
    "shuffle_replicate_nl": "CartesianProduct",
}

# Join types a nested-loop (replicated) request cannot serve: Spark would silently ignore it.
_NESTED_LOOP_REFUSED = {"left", "left_outer", "leftouter", "right", "right_outer", "rightouter",
                        "full", "outer", "full_outer", "fullouter", "left_anti", "leftanti", "anti",
                        "left_semi", "leftsemi", "semi"}


def hinted_join(left: DataFrame, right: DataFrame, on, how: str, strategy: str) -> DataFrame:
    """``left.join(right, on, how)`` with ``strategy`` requested on the right side.

    A nested-loop request on an outer, semi or anti join is refused with ``ValueError``,
    because Spark would ignore the hint and run another strategy. Ask for a broadcast only
    where the right side is known to fit in a task's memory.
    """
    if strategy not in STRATEGY_OPERATORS:
        raise ValueError(f"unknown join strategy {strategy!r}")
    if strategy == "shuffle_replicate_nl" and how.lower() in _NESTED_LOOP_REFUSED:
        raise ValueError(f"a nested-loop join cannot serve a {how} join")
    return left.join(right.hint(strategy), on, how)


def physical_plan(df: DataFrame) -> str:
    """The physical plan Spark reports for ``df`` (the final plan once it has run)."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def confirm_strategy(df: DataFrame, strategy: str, executed: bool = False) -> None:
    """Raise ``AssertionError`` unless ``df``'s plan uses the operator ``strategy`` asks for.

    Once ``df`` has run, adaptive execution reports its final plan first and the initial
    plan after it; only the final plan is searched. With ``executed=True`` the plan must be
    the final one.
    """
    operator = STRATEGY_OPERATORS[strategy]
    plan = physical_plan(df)
    if executed and "isFinalPlan=true" not in plan:
        raise AssertionError(f"the plan has not run yet:\n{plan}")
    final = plan.split("== Initial Plan ==")[0]
    if operator not in final:
        raise AssertionError(f"requested {strategy} but the plan has no {operator}:\n{plan}")
