"""Column-level validation rules derived from table constraints."""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import StrEnum, auto

from tillstar.functions.text import sql_text
from tillstar.warehouse.schema import LOAD_SCHEMA, STRICT_SCHEMA, Schema, Table


class RuleKind(StrEnum):
    """The type of constraint a rule checks."""

    REQUIRED = auto()
    FIT = auto()
    RANGE = auto()
    DOMAIN = auto()
    UNIQUE = auto()
    FOREIGN_KEY = auto()


@dataclass(frozen=True)
class Rule:
    """A single constraint on a column.

    Attributes:
        broken: SQL predicate that matches violating rows. None for key rules, which compare across rows.
        parent: Table referenced by a foreign key. The referenced column has the same name.
    """

    table: str
    column: str
    kind: RuleKind
    broken: str | None = None
    parent: str | None = None


def get_table_rules(table: Table, *kinds: RuleKind) -> list[Rule]:
    """Return a table's rules in column order, optionally filtered by ``kinds``."""
    return [
        rule for rule in _iter_table_rules(table) if not kinds or rule.kind in kinds
    ]


def get_schema_rules(schema: Schema) -> list[Rule]:
    """Return the rules for every table in the schema."""
    return [rule for table in schema.values() for rule in get_table_rules(table)]


def _iter_table_rules(table: Table) -> Iterator[Rule]:
    for field in table.fields:
        name = field.name
        if field.required:
            yield Rule(table.name, name, RuleKind.REQUIRED, f"{name} IS NULL")
        if field.length:
            yield Rule(
                table.name, name, RuleKind.FIT, f"length({name}) > {field.length}"
            )
        if field.type.startswith("decimal"):
            yield Rule(
                table.name,
                name,
                RuleKind.FIT,
                f"{name} IS NOT NULL AND try_cast({name} AS {field.type}) IS NULL",
            )
        if field.bounds:
            yield Rule(table.name, name, RuleKind.RANGE, f"NOT ({name} {field.bounds})")
        if field.labels:
            yield Rule(
                table.name,
                name,
                RuleKind.DOMAIN,
                f"{name} NOT IN ({', '.join(map(sql_text, field.labels))})",
            )
        if field.unique:
            yield Rule(table.name, name, RuleKind.UNIQUE)
        if field.parent:
            yield Rule(table.name, name, RuleKind.FOREIGN_KEY, parent=field.parent)


LOAD_RULES = tuple(get_schema_rules(LOAD_SCHEMA))
# Strict rules that are not enforced at load time.
STRICT_ONLY_RULES = tuple(
    rule for rule in get_schema_rules(STRICT_SCHEMA) if rule not in LOAD_RULES
)
