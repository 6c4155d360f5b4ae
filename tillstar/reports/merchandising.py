"""Merchandising reports on product sales by season and location. All exclude purchases without a product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    dense_rank,
    desc,
    expr,
    lag,
    lit,
    nullifzero,
    struct,
)

from tillstar.functions.arithmetic import money_sum, safe_divide
from tillstar.operators.groups import most_frequent, top_per_group
from tillstar.warehouse.schema import SEASONS
from tillstar.warehouse.star import Star

# Labels keyed by the sign of (rank - previous rank), and placeholders for rows with no previous season.
MOMENTUM_LABELS = {
    -1: "Rank Up (Growth Trend)",
    0: "Neutral",
    1: "Rank Down (Decline Trend)",
}
NO_MOMENTUM = "N/A"
NO_PREVIOUS_RANK = "N/A (First Season)"


def rank_shifts(star: Star) -> DataFrame:
    """Compare each category's seasonal revenue and rank with the last preceding season in which it had sales.

    Unrecognized seasons sort after Winter, in lexicographic order.
    """
    sales = star.purchases("category", how="inner").groupBy("season", "category")
    sales = sales.agg(money_sum("purchase_amount").alias("revenue"))
    ranked_df = sales.withColumn(
        "rank", dense_rank().over(Window.partitionBy("season").orderBy(desc("revenue")))
    )

    season_index = nullifzero(array_position(lit(list(SEASONS)), col("season")))
    category_window = Window.partitionBy("category").orderBy(
        season_index.asc_nulls_last(), "season"
    )
    lagged_df = ranked_df.withColumn(
        "before", lag(struct("rank", "revenue")).over(category_window)
    )
    momentum_map = create_map(
        *(lit(item) for pair in MOMENTUM_LABELS.items() for item in pair)
    )
    return lagged_df.select(
        "season",
        "category",
        col("revenue").alias("current_season_revenue"),
        col("rank").alias("seasonal_rank"),
        coalesce(col("before.rank").cast("string"), lit(NO_PREVIOUS_RANK)).alias(
            "previous_season_rank"
        ),
        coalesce(
            momentum_map[expr("int(sign(rank - before.rank))")], lit(NO_MOMENTUM)
        ).alias("rank_momentum"),
        expr("revenue - coalesce(before.revenue, revenue) AS revenue_variance"),
    ).orderBy("season", "seasonal_rank", "category")


def size_demand(star: Star) -> DataFrame:
    """Return units sold, total sales and the top colour by units for each category and size."""
    color_sales = star.purchases("category", how="inner").groupBy(
        "category", "size", "color"
    )
    color_sales = color_sales.agg(
        count("*").alias("units"), money_sum("purchase_amount").alias("sales")
    )
    size_sales = color_sales.groupBy("category", "size").agg(
        F.sum("units").alias("units_sold"),
        money_sum("sales").alias("total_sales"),
        most_frequent("color", "units").alias("top_performing_color"),
    )
    return size_sales.orderBy("category", desc("total_sales"), "size")


def build_color_heatmap(star: Star) -> DataFrame:
    """Pivot units by season for each category, size and colour, with the colour's share of its category and size."""
    season = col("season")
    size_units = F.sum(count("*")).over(Window.partitionBy("category", "size"))
    by_color = star.purchases("category", how="inner").groupBy(
        "category", "size", "color"
    )
    return by_color.agg(
        *(count_if(season == name).alias(f"{name.lower()}_units") for name in SEASONS),
        count_if(~season.isin(*SEASONS)).alias("other_units"),
        safe_divide(count("*"), size_units).alias("color_share"),
    )


def rank_best_sellers(star: Star, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` products by revenue per location and season, breaking ties by lowest product ID."""
    group_keys = ["location_name", "season"]
    sales = star.purchases("location_name", how="inner").groupBy(
        *group_keys, "product_id"
    )
    sales = sales.agg(
        money_sum("purchase_amount").alias("revenue"), count("*").alias("units_sold")
    )
    enriched_sales = sales.join(star["dim_products"], "product_id")
    top_products = top_per_group(
        enriched_sales,
        group_keys,
        [desc("revenue"), asc("product_id")],
        top_n,
        "product_rank",
    )
    return top_products.select(
        *group_keys,
        "product_rank",
        "product_id",
        "item_name",
        "category",
        "revenue",
        "units_sold",
    )
