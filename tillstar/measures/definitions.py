"""Measure definitions: SQL formulas over a group's base aggregates and a few inputs computed outside the group."""

from collections.abc import Iterable
from dataclasses import dataclass

from tillstar.errors import RequestError
from tillstar.functions.arithmetic import MONEY_TYPE

SALES_TARGET = 50_000
MOVING_SPAN = 100
# The dashboard's colours for revenue above the target (green) and at or below it (red).
ABOVE_TARGET_COLOR = "#107C41"
BELOW_TARGET_COLOR = "#C8102E"
# The overview page's title template, and the default labels used when gender or season is not filtered.
TITLE = "Executive Financial Summary - %s | Season: %s"
ALL_GENDERS = "All Genders"
ALL_SEASONS = "All Seasons"


@dataclass(frozen=True)
class MeasureDefinition:
    """A SQL formula and its input columns. Monetary inputs are in whole cents."""

    formula: str
    inputs: tuple[str, ...]


def sales_status_sql(revenue: str, target: str) -> str:
    """Return SQL for the status colour that indicates whether ``revenue`` exceeds ``target``."""
    return f"if({revenue} > {target}, '{ABOVE_TARGET_COLOR}', '{BELOW_TARGET_COLOR}')"


def title_sql(gender: str, season: str) -> str:
    """Return SQL for the overview title. Null labels are rendered as empty strings."""
    return f"format_string('{TITLE}', coalesce({gender}, ''), coalesce({season}, ''))"


def _cents_to_dollars_sql(cents: str, data_type: str = MONEY_TYPE) -> str:
    return f"CAST({cents} * 0.01BD AS {data_type})"


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0)"


def _count_measure(count_col: str) -> MeasureDefinition:
    return MeasureDefinition(f"coalesce({count_col}, 0)", (count_col,))


DASHBOARD_MEASURES = {
    "total_revenue": MeasureDefinition(
        _cents_to_dollars_sql("_revenue"), ("_revenue",)
    ),
    "order_count": _count_measure("_orders"),
    "aov": MeasureDefinition(
        _safe_divide_sql(_cents_to_dollars_sql("_revenue"), "_orders"),
        ("_revenue", "_orders"),
    ),
    "promo_sales_ratio": MeasureDefinition(
        _safe_divide_sql("_promo_revenue", "_revenue"), ("_promo_revenue", "_revenue")
    ),
    "total_clv": MeasureDefinition(
        _cents_to_dollars_sql("_clv", "decimal(22,2)"), ("_clv",)
    ),
    "average_clv": MeasureDefinition(
        f"try_divide(double({_cents_to_dollars_sql('_clv')}), _clv_rows)",
        ("_clv", "_clv_rows"),
    ),
    "repeat_purchase_rate": MeasureDefinition(
        _safe_divide_sql("_repeat_customers", "_customers"),
        ("_repeat_customers", "_customers"),
    ),
    "nps_proxy": MeasureDefinition(
        _safe_divide_sql("_promoters - _detractors", "_orders"),
        ("_promoters", "_detractors", "_orders"),
    ),
    "running_total_sales": MeasureDefinition(
        _cents_to_dollars_sql("_running_revenue"),
        ("_running_revenue", "_last_purchase"),
    ),
    "aov_moving_average": MeasureDefinition(
        _safe_divide_sql(_cents_to_dollars_sql("_span_revenue"), "_span_orders"),
        ("_span_revenue", "_span_orders", "_last_purchase"),
    ),
    "category_sales_rank": MeasureDefinition(
        "_category_rank", ("_category_rank", "_revenue")
    ),
    "sales_status": MeasureDefinition(
        sales_status_sql(_cents_to_dollars_sql("_revenue"), "_target"),
        ("_revenue", "_target"),
    ),
    "executive_title": MeasureDefinition(
        title_sql("_gender_label", "_season_label"), ("_gender_label", "_season_label")
    ),
}

# The dashboard's measures, plus optional supporting measures that expose the components of its ratios.
MEASURES = {
    **DASHBOARD_MEASURES,
    "promo_revenue": MeasureDefinition(
        _cents_to_dollars_sql("_promo_revenue"), ("_promo_revenue",)
    ),
    "total_customers": _count_measure("_customers"),
    "repeat_customers": _count_measure("_repeat_customers"),
    "promoters": _count_measure("_promoters"),
    "detractors": _count_measure("_detractors"),
    "nps_given_only": MeasureDefinition(
        _safe_divide_sql("_given_net", "_given_ratings"),
        ("_given_net", "_given_ratings"),
    ),
}


def get_measure_inputs(measures: Iterable[str]) -> list[str]:
    """Return the distinct input columns required by the given measures."""
    measures = list(measures)
    if not measures or not MEASURES.keys() >= set(measures):
        raise RequestError(
            f"measures must be one or more of {', '.join(MEASURES)}; got {measures}"
        )
    return list(
        dict.fromkeys(name for measure in measures for name in MEASURES[measure].inputs)
    )


def get_measure_expressions(measures: Iterable[str]) -> list[str]:
    """Return SQL select expressions that compute the given measures from their inputs."""
    return [f"{MEASURES[name].formula} AS {name}" for name in measures]
