"""Validation of rows staged for a warehouse table. Each staged row is uniquely identified by stage_row."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillstar.functions.text import sql_text
from tillstar.operators.groups import aggregate_to_rows
from tillstar.operators.joins import skew_aware_join, hint_shuffle_if_large
from tillstar.quality.rules import RuleKind, get_table_rules
from tillstar.storage import materialize
from tillstar.warehouse.schema import Table
from tillstar.warehouse.star import Star

LOADED = "loaded"


def missing_values(staged: DataFrame, table: Table) -> DataFrame:
    """Return the null count and first null row for each required column present in ``staged``."""
    return aggregate_to_rows(
        staged,
        (
            {
                "column_name": sql_text(rule.column),
                "violations": f"count_if({rule.broken})",
                "first_stage_row": f"min(if({rule.broken}, stage_row, NULL))",
            }
            for rule in get_table_rules(table, RuleKind.REQUIRED)
            if rule.column in staged.columns
        ),
    )


def rule_violations(staged: DataFrame, table: Table) -> DataFrame:
    """Return one row per range or allowed-values violation. Values are checked before rounding."""
    rules = [
        rule
        for rule in get_table_rules(table, RuleKind.RANGE, RuleKind.DOMAIN)
        if rule.column in staged.columns
    ]
    stack_args = ", ".join(
        f"'{rule.column}', '{rule.kind}', {rule.broken}" for rule in rules
    )
    invalid_df = staged.where(" OR ".join(rule.broken for rule in rules))
    results_df = invalid_df.selectExpr(
        "stage_row",
        f"stack({len(rules)}, {stack_args}) AS (column_name, rule_kind, broken)",
    )
    return results_df.where("broken").drop("broken")


def duplicate_keys(staged: DataFrame, table: Table, star: Star) -> DataFrame:
    """Find keys that an append would duplicate: those staged more than once or already in the warehouse."""
    row_versions = (
        staged.where(col(table.key).isNotNull())
        .groupBy(*staged.drop("stage_row").columns)
        .agg(
            count("*").alias("rows"),
            F.min("stage_row").alias("lowest"),
            F.max("stage_row").alias("highest"),
        )
    )
    key_counts = row_versions.groupBy(col(table.key).alias("key_value")).agg(
        F.sum("rows").alias("staged_rows"),
        count("*").alias("versions"),
        F.min("lowest").alias("first_stage_row"),
        F.max("highest").alias("last_stage_row"),
    )
    existing_keys = star[table.name].selectExpr(
        f"{table.key} AS key_value", "true AS in_warehouse"
    )
    return (
        key_counts.join(existing_keys, "key_value", "left")
        .fillna({"in_warehouse": False})
        .where("staged_rows > 1 OR in_warehouse")
        .select(
            "key_value",
            "staged_rows",
            "versions",
            "in_warehouse",
            "first_stage_row",
            "last_stage_row",
        )
    )


def find_orphan_keys(staged: DataFrame, table: Table, star: Star) -> DataFrame:
    """Find non-null foreign keys missing from their dimension, with the row count and first staged row for each."""
    rules = get_table_rules(table, RuleKind.FOREIGN_KEY)
    referenced_keys = (
        staged.unpivot(
            "stage_row", [rule.column for rule in rules], "column_name", "missing_id"
        )
        .where("missing_id IS NOT NULL")
        .groupBy("column_name", "missing_id")
        .agg(
            count("*").alias("staged_rows"), F.min("stage_row").alias("first_stage_row")
        )
    )
    dim_keys = (
        star[rule.parent].unpivot([], rule.column, "column_name", "missing_id")
        for rule in rules
    )
    return referenced_keys.join(
        reduce(DataFrame.union, dim_keys), ["column_name", "missing_id"], "left_anti"
    )


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add any missing columns that have a default value. Nulls in existing columns are not filled."""
    existing_columns = df.columns
    missing_fields = (
        field
        for field in table.fields
        if field.default and field.name not in existing_columns
    )
    return df.withColumns({field.name: expr(field.default) for field in missing_fields})


def conform_to_schema(staged: DataFrame, table: Table) -> DataFrame:
    """Cast staged rows to the table's schema, listing the columns that exceed their length or precision.

    Decimals are rounded half away from zero and become null on overflow. Long strings are not truncated.
    """
    rules = sorted(get_table_rules(table, RuleKind.FIT), key=lambda rule: rule.column)
    overflow_columns_sql = ", ".join(
        f"if({rule.broken}, '{rule.column}', NULL)" for rule in rules
    )
    return apply_defaults(staged, table).selectExpr(
        "stage_row",
        *(
            f"try_cast({field.name} AS {field.type}) AS {field.name}"
            for field in table.fields
        ),
        f"concat_ws(',', {overflow_columns_sql}) AS misfit_columns",
    )


def classify_staged_rows(staged: DataFrame, table: Table, star: Star) -> DataFrame:
    """Return each staged row's key and ``outcome``: its first rejection reason, or ``loaded``.

    The reasons are ``missing_value``, ``too_large``, ``out_of_range``, ``bad_label``, ``orphan`` and
    ``duplicate_key``. For each new key, only the earliest valid row is loaded.
    """
    checked_df = materialize(_with_row_violations(staged, table, star))
    first_valid_df = (
        checked_df.where("fault IS NULL")
        .groupBy(table.key)
        .agg(F.min("stage_row").alias("stage_row"))
    )
    existing_keys = hint_shuffle_if_large(star[table.name].select(table.key))
    accepted_df = first_valid_df.join(existing_keys, table.key, "left_anti").selectExpr(
        "stage_row", "true AS accepted"
    )
    outcome = f"coalesce(fault, if(accepted, '{LOADED}', 'duplicate_key')) AS outcome"
    return checked_df.join(
        hint_shuffle_if_large(accepted_df), "stage_row", "left"
    ).selectExpr("stage_row", table.key, outcome)


def _with_row_violations(staged: DataFrame, table: Table, star: Star) -> DataFrame:
    def build_violation_predicate(kind: RuleKind) -> str:
        return (
            " OR ".join(f"({rule.broken})" for rule in get_table_rules(table, kind))
            or "false"
        )

    decimal_columns = (
        field.name for field in table.fields if field.type.startswith("decimal")
    )
    df = apply_defaults(staged, table).withColumns(
        {name: F.round(name, 2) for name in decimal_columns}
    )
    orphan_predicates = ["false"]
    for rule in get_table_rules(table, RuleKind.FOREIGN_KEY):
        dim_keys = star[rule.parent].selectExpr(
            rule.column, f"true AS _known_{rule.column}"
        )
        df = skew_aware_join(
            df,
            dim_keys,
            [rule.column],
            spread_by="stage_row",
            keys_from=staged,
            growing=True,
        )
        orphan_predicates.append(
            f"({rule.column} IS NOT NULL AND _known_{rule.column} IS NULL)"
        )
    predicates_by_reason = {
        "missing_value": build_violation_predicate(RuleKind.REQUIRED),
        "too_large": build_violation_predicate(RuleKind.FIT),
        "out_of_range": build_violation_predicate(RuleKind.RANGE),
        "bad_label": build_violation_predicate(RuleKind.DOMAIN),
        "orphan": " OR ".join(orphan_predicates),
    }
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{reason}'"
        for reason, predicate in predicates_by_reason.items()
    )
    return df.selectExpr("stage_row", table.key, f"CASE {when_clauses} END AS fault")
