"""Count the rows that the joins of a query gave."""

from __future__ import annotations

from pyspark.sql import DataFrame


def inner_join_rows(df: DataFrame) -> int:
    """Rows that the inner joins of an already collected ``df`` gave."""

    def count(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return count(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return count(node.plan())
        own = node.metrics().apply("numOutputRows").value() if "Join" in kind and node.joinType().toString() == "Inner" else 0
        return own + sum(count(node.children().apply(i)) for i in range(node.children().size()))

    return count(df._jdf.queryExecution().executedPlan())
