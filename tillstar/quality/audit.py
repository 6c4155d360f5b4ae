"""Validate a warehouse against a set of data quality rules."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, when

from tillstar.errors import DataError
from tillstar.functions.text import sql_text
from tillstar.operators.groups import aggregate_to_rows
from tillstar.quality.rules import LOAD_RULES, RuleKind, Rule, get_schema_rules
from tillstar.warehouse.schema import LOAD_SCHEMA, Schema
from tillstar.warehouse.star import Star


def audit(star: Star, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule, with the number of rows checked and the number of violations.

    A unique rule counts every row after the first for each value. A foreign key rule counts rows whose non-null
    key is missing from the parent table. Each table is scanned once for row-level rules and once for key rules.
    """
    tables = dict.fromkeys(rule.table for rule in rules)
    violation_counts = [
        _count_row_violations(star[table], table, rules) for table in tables
    ]
    if any(rule.broken is None for rule in rules):
        violation_counts.append(_count_key_violations(star, rules))
    totals = (
        reduce(DataFrame.union, violation_counts)
        .groupBy("rule")
        .agg(
            F.sum("checked_rows").alias("checked_rows"),
            F.sum("violations").alias("violations"),
        )
    )
    labels_sql = ", ".join(
        f"array({', '.join(map(sql_text, (rule.table, rule.column, rule.kind)))})"
        for rule in rules
    )
    return totals.withColumn("names", expr(f"array({labels_sql})[rule]")).selectExpr(
        "names[0] AS table_name",
        "names[1] AS column_name",
        "names[2] AS rule_kind",
        "checked_rows",
        "violations",
        "violations = 0 AS passed",
    )


def broken_rules(star: Star, rules: Sequence[Rule] = LOAD_RULES) -> list[str]:
    """Return a message for each rule that the warehouse violates."""
    failed = audit(star, rules).where("NOT passed").collect()
    return sorted(
        f"{row.table_name}.{row.column_name} ({row.rule_kind}): {row.violations} rows"
        for row in failed
    )


def enforce_rules(star: Star, schema: Schema = LOAD_SCHEMA) -> None:
    """Raise a :class:`DataError` listing the violated rules, if there are any."""
    if violations := broken_rules(star, get_schema_rules(schema)):
        raise DataError(f"the tables break their rules: {'; '.join(violations)}")


def _count_row_violations(
    df: DataFrame, table: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return the row count for each rule on ``table``, along with violation counts for its row-level rules."""
    return aggregate_to_rows(
        df,
        (
            {
                "rule": str(rule_id),
                "checked_rows": "count(*)",
                "violations": f"count_if({rule.broken or 'false'})",
            }
            for rule_id, rule in enumerate(rules)
            if rule.table == table
        ),
    )


def _count_key_violations(star: Star, rules: Sequence[Rule]) -> DataFrame:
    """Count unique and foreign key violations with a single aggregation over key occurrences.

    Aggregating instead of joining means that a hot key is shuffled only once per task.
    """
    key_counts = _extract_key_occurrences(star, rules).groupBy("rule", "id", "text")
    key_counts = key_counts.agg(
        F.sum("uses").alias("uses"), bool_or("in_parent").alias("in_parent")
    )
    is_unique_rule = col("rule").isin(
        [rule_id for rule_id, rule in enumerate(rules) if rule.kind is RuleKind.UNIQUE]
    )
    violations = (
        when(is_unique_rule, col("uses") - 1)
        .when(col("in_parent"), 0)
        .otherwise(col("uses"))
    )
    return key_counts.select(
        "rule", lit(0).alias("checked_rows"), violations.alias("violations")
    )


def _extract_key_occurrences(star: Star, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per key rule and non-null key occurrence, scanning each table once.

    The key is stored in ``id`` or ``text``, depending on its type. Rows from the checked table have ``uses`` set
    to 1, and rows from the parent table have ``in_parent`` set to true.
    """
    stack_rows_by_table: dict[str, list[str]] = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        if rule.kind in (RuleKind.UNIQUE, RuleKind.FOREIGN_KEY):
            is_string = dict(star[rule.table].dtypes)[rule.column] == "string"
            key_sql = (
                f"bigint(NULL), {rule.column}"
                if is_string
                else f"bigint({rule.column}), string(NULL)"
            )
            stack_rows_by_table[rule.table].append(f"{rule_id}, {key_sql}, 1, false")
            if rule.parent:
                stack_rows_by_table[rule.parent].append(
                    f"{rule_id}, {key_sql}, 0, true"
                )
    occurrences = (
        star[table].selectExpr(
            f"stack({len(rows)}, {', '.join(rows)}) AS (rule, id, text, uses, in_parent)"
        )
        for table, rows in stack_rows_by_table.items()
    )
    return reduce(DataFrame.union, occurrences).where(
        "id IS NOT NULL OR text IS NOT NULL"
    )
