"""Declared rules for rows, checked in one pass that writes passing and failing rows apart.

    rules = [
        Rule("amount_positive", "amount <= 0"),
        Known("branch_known", "branch_code", "branches", "branch_code"),
        Rule("account_open", "closed_on < date(posted_at)", Lookup("accounts", "account_id", "min(closed_on) AS closed_on")),
    ]
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerqc.session import broadcast_if_small, stage

log = logging.getLogger(__name__)

FAILED = "failed_rules"
_PASSED = "passed"


class Lookup(NamedTuple):
    """A value from the rows of another table that share a column's value.

    ``value`` is an aggregate expression with a name that the checked rows don't use.
    """

    table: str
    column: str
    value: str


class Rule(NamedTuple):
    """Rows for which the SQL condition ``broken`` is true break the rule; where it is NULL they don't."""

    name: str
    broken: str
    lookup: Lookup | None = None


class Known(NamedTuple):
    """Values of ``column`` must occur in a column of another table; NULL breaks nothing."""

    name: str
    column: str
    table: str
    table_column: str


def check_rules(rows: DataFrame, rules: Sequence[Rule | Known], tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows with ``failed_rules``, the ascending names of the rules each one breaks.

    Unknown values are found first on the distinct values alone, so the rows are
    only joined with the few that are missing. A rule that can't be evaluated,
    for want of a column or table, is logged and counts as unbroken.
    """
    judged, broken = rows, []
    for place, rule in enumerate(rules):
        try:
            judged, condition = _judge(judged, rows, rule, tables, place)
        except (AnalysisException, KeyError) as problem:
            log.error("rule %s can't be checked: %s", rule.name, problem)
            continue
        broken.append(F.when(condition, F.lit(rule.name)))
    names = F.array_compact(F.array(*broken)) if broken else F.array()
    failed = F.sort_array(F.array_distinct(names.cast("array<string>")))
    return judged.select(*(F.col(f"`{c}`") for c in rows.columns), failed.alias(FAILED))


def _judge(
    judged: DataFrame, rows: DataFrame, rule: Rule | Known, tables: Mapping[str, DataFrame], place: int
) -> tuple[DataFrame, Column]:
    """The rows with what the rule needs joined to them, and the condition that breaks it."""
    if isinstance(rule, Known):
        mark, column = f"_missing_{place}", f"`{rule.column}`"
        known = tables[rule.table].select(F.col(f"`{rule.table_column}`").alias(rule.column)).dropna()
        missing = rows.select(column).dropna().distinct().join(known.distinct(), rule.column, "left_anti")
        missing = stage(missing.withColumn(mark, F.lit(True)), f"missing-{rule.name}")
        return judged.join(broadcast_if_small(missing), rule.column, "left"), F.col(mark)
    mark = f"_broken_{place}"
    if rule.lookup is None:
        return judged.select("*", F.expr(rule.broken).alias(mark)), F.col(mark)
    table, column, value = rule.lookup
    found = stage(tables[table].groupBy(f"`{column}`").agg(F.expr(value)), f"values-for-{rule.name}")
    with_value = judged.join(broadcast_if_small(found), column, "left").select("*", F.expr(rule.broken).alias(mark))
    return with_value.drop(found.columns[-1]), F.col(mark)


def quarantine(
    rows: DataFrame, rules: Sequence[Rule | Known], tables: Mapping[str, DataFrame], path: str
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Writes passing and failing rows apart under ``path``; returns both, and how many rows break each rule.

    One pass writes ``<path>/passed=true`` and ``<path>/passed=false`` and counts
    on the way. Rows are unchanged and repeats are kept, so both together are
    the input. ``failed_rules`` is left out of the passing rows returned.
    """
    checked = check_rules(rows, rules, tables)
    counts = Observation("broken rules")
    per_rule = [F.count_if(F.array_contains(FAILED, rule.name)).alias(rule.name) for rule in rules]
    counted = checked.observe(counts, F.count(F.lit(1)).alias("checked_rows"), *per_rule)
    counted.withColumn(_PASSED, F.size(FAILED) == 0).write.partitionBy(_PASSED).parquet(path)
    found = {name: int(n) for name, n in counts.get.items() if name != "checked_rows"}
    for name, n in found.items():
        (log.warning if n else log.info)("rule %s: %d rows break it", name, n)
    schema = T.StructType([*checked.schema, T.StructField(_PASSED, T.BooleanType())])
    written = rows.sparkSession.read.schema(schema).parquet(path)
    return written.filter(_PASSED).drop(_PASSED, FAILED), written.filter(~F.col(_PASSED)).drop(_PASSED), found

