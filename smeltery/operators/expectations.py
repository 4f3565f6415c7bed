"""Data quality expectations: collect pass/fail metrics and handle violations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from smeltery.functions.columns import all_of, row_index_in_partition

ACTIONS = ("warn", "drop", "fail")
COUNTS_TYPE = (
    "struct<rule:string,total:bigint,passed:bigint,failed:bigint,null_rows:bigint>"
)


class ExpectationFailed(RuntimeError):
    """Raised when rows violate a rule whose action is `fail`."""


@dataclass(frozen=True)
class Expectation:
    """A named SQL condition. A row passes only if it is true; null counts as a violation.

    `on_violation` is `warn` (count the row and keep it), `drop` (count it and quarantine it) or
    `fail` (abort before anything is published).
    """

    name: str
    condition: str
    on_violation: str = "warn"

    def __post_init__(self) -> None:
        if self.on_violation not in ACTIONS:
            raise ValueError(
                f"on_violation must be one of {ACTIONS}, not {self.on_violation!r}"
            )

    @property
    def passes(self) -> Column:
        """Whether a row passes; never null."""
        return F.expr(self.condition).eqNullSafe(True)

    @property
    def counts(self) -> Column:
        """Aggregate expression for this rule's row counts, as a `COUNTS_TYPE` struct."""
        predicate = F.expr(self.condition)
        return F.struct(
            F.lit(self.name).alias("rule"),
            F.count("*").alias("total"),
            F.count_if(predicate).alias("passed"),
            F.count_if(~predicate).alias("failed"),
            F.count_if(predicate.isNull()).alias("null_rows"),
        )


def measure(rows: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return one row per rule with `total`, `passed`, `failed` and `null_rows`, in one scan."""
    return rows.agg(_rule_counts(rules)).select(F.inline("counts"))


def get_valid_rows(rows: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return the rows that pass every `drop` rule."""
    return rows.filter(all_of(rule.passes for rule in _get_drop_rules(rules)))


def get_quarantined_rows(rows: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return the rows that violate a `drop` rule, with the first such rule's name as `reason`."""
    violations = [F.when(~rule.passes, rule.name) for rule in _get_drop_rules(rules)]
    reason = F.coalesce(*violations, F.lit(None).cast("string"))
    return rows.withColumn("reason", reason).filter("reason IS NOT NULL")


class ExpectationObserver:
    """Collects rule metrics during a write, so that validation needs no extra scan.

    Run one action on `rows`, then call `check`. Observed metrics are double-counted if a task
    reports twice, for example after executor loss. Each task therefore also reports its partition
    ID, and if any ID is duplicated the metrics are recomputed in a separate pass.
    """

    def __init__(self, rows: DataFrame, rules: Sequence[Expectation]):
        self.rows = self._unobserved = rows
        self._rules = rules
        self._observation = Observation()
        if rules:
            tagged = rows.withColumn(
                "_task", F.when(row_index_in_partition() == 0, F.spark_partition_id())
            )
            metrics = _rule_counts(rules), F.collect_list("_task").alias("tasks")
            self.rows = tagged.observe(self._observation, *metrics).drop("_task")

    def check(self) -> list[dict]:
        """Return each rule's counts, or raise `ExpectationFailed` if a `fail` rule was violated."""
        if not self._rules:
            return []
        results = self._observed() or measure(self._unobserved, self._rules).collect()
        for rule, counts in zip(self._rules, results, strict=True):
            num_violations = counts.total - counts.passed
            if rule.on_violation == "fail" and num_violations:
                raise ExpectationFailed(
                    f"{num_violations} of {counts.total} rows break {rule.name}: {rule.condition}"
                )
        return [counts.asDict() for counts in results]

    def _observed(self) -> list[Row] | None:
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            # If the output is empty, Spark may prune the observation and its metrics from the plan.
            return None
        has_unique_tasks = metrics and len(set(metrics["tasks"])) == len(
            metrics["tasks"]
        )
        return metrics["counts"] if has_unique_tasks else None


def _rule_counts(rules: Sequence[Expectation]) -> Column:
    return F.array(*(rule.counts for rule in rules)).alias("counts")


def _get_drop_rules(rules: Sequence[Expectation]) -> list[Expectation]:
    return [rule for rule in rules if rule.on_violation == "drop"]
