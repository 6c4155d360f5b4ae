"""Columns, types and constraints for the six warehouse tables.

``LOAD_SCHEMA`` defines the minimum constraints for stored data. ``STRICT_SCHEMA`` adds allowed values,
unique names and tighter ranges, and is used to validate newly staged rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from tillstar.functions.features import LOYALTY_SEGMENTS, SENTIMENTS

# The accepted genders, and the seasons in calendar order.
GENDERS = ("Male", "Female", "Non-Binary", "Other")
SEASONS = ("Spring", "Summer", "Fall", "Winter")

# Valid ranges, as SQL predicate fragments to append to a column name.
VALID_AGE = "BETWEEN 18 AND 120"
VALID_AMOUNT = "> 0"
VALID_RATING = "BETWEEN 1 AND 5"

CUSTOMERS = "dim_customers"
FACT = "fact_purchases"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        length: maximum string length, in code points.
        default: SQL expression used when the column is missing from the input.
        bounds: SQL predicate fragment appended to the column name to define the valid range.
        labels: the allowed string values, or empty if unrestricted.
        parent: the dimension that this foreign key references. Only foreign keys are nullable.
        cascades: whether deleting the parent row cascades to this row. Otherwise the delete is rejected.
    """

    name: str
    type: str
    length: int | None = None
    default: str | None = None
    bounds: str | None = None
    labels: tuple[str, ...] = ()
    unique: bool = False
    parent: str | None = None
    cascades: bool = False

    @property
    def required(self) -> bool:
        """Whether the column is non-nullable."""
        return self.parent is None


@dataclass(frozen=True)
class Table:
    """A table whose first field is its primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        """The name of the primary key."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """All column names, in order."""
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """All column names except the primary key."""
        return self.columns[1:]

    @property
    def ddl(self) -> str:
        """The Spark schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return self.fields[self.columns.index(name)]


Schema = Mapping[str, Table]


def _make_table(name: str, primary_key: str, *fields: Field) -> Table:
    return Table(name, (Field(primary_key, "bigint", unique=True), *fields))


_TABLES = (
    _make_table(
        CUSTOMERS,
        "customer_id",
        Field("age", "int", bounds=">= 18"),
        Field("age_group", "string", length=50),
        Field("gender", "string", length=20),
        Field("subscription_status", "boolean"),
    ),
    _make_table(
        "dim_products",
        "product_id",
        Field("item_name", "string", length=100),
        Field("category", "string", length=100),
    ),
    _make_table(
        "dim_locations", "location_id", Field("location_name", "string", length=100)
    ),
    _make_table(
        "dim_shipping", "shipping_id", Field("shipping_type", "string", length=100)
    ),
    _make_table(
        "dim_payment", "payment_id", Field("payment_method", "string", length=100)
    ),
    _make_table(
        FACT,
        "purchase_id",
        Field("customer_id", "bigint", parent=CUSTOMERS, cascades=True),
        Field("product_id", "bigint", parent="dim_products"),
        Field("location_id", "bigint", parent="dim_locations"),
        Field("shipping_id", "bigint", parent="dim_shipping"),
        Field("payment_id", "bigint", parent="dim_payment"),
        Field("size", "string", length=10),
        Field("color", "string", length=50),
        Field("season", "string", length=20),
        Field("review_rating", "decimal(3,2)", bounds=VALID_RATING),
        Field("review_rating_imputed", "boolean", default="false"),
        Field("discount_applied", "boolean", default="false"),
        Field("purchase_amount", "decimal(10,2)", bounds=VALID_AMOUNT),
        Field("previous_purchases", "int", default="0"),
        Field("purchase_frequency_days", "int"),
        Field("estimated_clv", "decimal(12,2)"),
        Field("estimated_annual_spend", "decimal(12,2)"),
        Field("sentiment_class", "string", length=20),
        Field("loyalty_segment", "string", length=50),
    ),
)

# Per-column overrides that the strict schema applies on top of the load schema.
_STRICT_OVERRIDES = {
    "age": {"bounds": VALID_AGE},
    "gender": {"labels": GENDERS},
    "subscription_status": {"default": "false"},
    "location_name": {"unique": True},
    "shipping_type": {"unique": True},
    "payment_method": {"unique": True},
    "season": {"labels": SEASONS},
    "previous_purchases": {"bounds": ">= 0"},
    "purchase_frequency_days": {"bounds": "> 0"},
    "estimated_clv": {"bounds": ">= 0"},
    "estimated_annual_spend": {"bounds": ">= 0"},
    "sentiment_class": {"labels": SENTIMENTS},
    "loyalty_segment": {"labels": LOYALTY_SEGMENTS},
}

LOAD_SCHEMA: Schema = {table.name: table for table in _TABLES}
STRICT_SCHEMA: Schema = {
    table.name: Table(
        table.name,
        tuple(
            replace(field, **_STRICT_OVERRIDES.get(field.name, {}))
            for field in table.fields
        ),
    )
    for table in _TABLES
}

# In load order: each table comes after the tables it references.
TABLE_NAMES = tuple(LOAD_SCHEMA)
DIMENSIONS = tuple(table for table in _TABLES if table.name != FACT)
# Dimensions with warehouse-generated surrogate keys.
LOOKUP_DIMENSIONS = tuple(table for table in DIMENSIONS if table.name != CUSTOMERS)
