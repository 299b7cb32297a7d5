"""Forecast monthly transaction counts per product.

Most products have too few sales to estimate their own seasonality, so the model is pooled::

    expected = store-wide linear trend x store-wide seasonal index x the product's share of recent sales

A month with no sales at all is treated as an outage, and a single outlier month far above a product's other months
as a bulk order. Neither affects the forecast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    get,
    greatest,
    lit,
    make_date,
    median,
    nth_value,
    pmod,
    posexplode,
    regr_slope,
    sequence,
    transform,
    when,
    zeroifnull,
)

from tillbook.sources.scratch import checkpoint

# Half-life of the exponential decay weights used to compute a product's share of sales.
SHARE_HALF_LIFE_MONTHS = 24

_OUTLIER_FACTOR = 2
_NUM_REFITS = 3
_MIN_TREND_MONTHS = 13


def forecast_year(
    sales: DataFrame, products: DataFrame, year: int, training_years: int = 3
) -> DataFrame:
    """Return the ``forecast``, ``actual`` and ``baseline`` counts for every product and month of ``year``.

    The model is fitted only on the ``training_years`` before ``year``. The baseline is the mean of their last quarter.
    """
    # Step 0 is January of the forecast year, and training months have negative steps.
    step = col("step")
    counts = checkpoint(
        sales.filter(
            col("purchase_date").between(
                date(year - training_years, 1, 1), date(year, 12, 31)
            )
        )
        .groupBy(
            "product_id",
            (
                (F.year("purchase_date") - year) * 12 + F.month("purchase_date") - 1
            ).alias("step"),
        )
        .agg(count("*").alias("sold"))
        .join(products, "product_id", "left_semi")
    )
    training = checkpoint(
        counts.filter(step < 0).withColumn("usual", _replace_outlier_with_median())
    )
    per_product = training.groupBy("product_id").agg(
        _recency_weighted_sales().alias("weighted_sales"),
        (F.sum(when(step >= -3, col("sold"))) / 3).alias("baseline"),
    )
    store_factors = _forecast_store_factors(
        training.groupBy("step").agg(F.sum("usual").alias("usual"))
    ).scalar()

    expected = zeroifnull(col("weighted_sales") * col("factor"))
    return (
        products.select("product_id")
        .join(per_product, "product_id", "left")
        .withColumn("outlook", store_factors)
        .select("*", posexplode("outlook").alias("step", "factor"))
        .join(counts, ["product_id", "step"], "left")
        .select(
            "product_id",
            make_date(lit(year), step + 1, lit(1)).alias("forecast_month"),
            zeroifnull("sold").alias("actual"),
            zeroifnull("baseline").alias("baseline"),
            _poisson_median(expected).alias("forecast"),
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline."""
    return forecasts.agg(
        *(
            F.sum(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
            for name in ("forecast", "baseline")
        )
    )


def _replace_outlier_with_median() -> Column:
    """Return the monthly count, or the product's median if the count far exceeds its second-highest month."""
    product_window = Window.partitionBy("product_id")
    ranked_window = product_window.orderBy(desc("sold")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_outlier = col("sold") > _OUTLIER_FACTOR * (
        nth_value("sold", 2).over(ranked_window) + 1
    )
    return when(is_outlier, median("sold").over(product_window)).otherwise(col("sold"))


def _recency_weighted_sales() -> Column:
    return F.sum(col("usual") * F.pow(2.0, col("step") / SHARE_HALF_LIFE_MONTHS))


def _forecast_store_factors(monthly_counts: DataFrame) -> DataFrame:
    """Return a single array of the twelve expected store-wide counts, each divided by recency-weighted sales.

    ``monthly_counts`` has one row per training month. Trend and seasonality are fitted alternately, each with the
    other held fixed.
    """
    step, sales_count = col("step"), col("usual")
    month_of_year = pmod(step, 12)
    global_window = Window.partitionBy()
    month_window = Window.partitionBy(month_of_year)
    deseasonalized = sales_count / col("season")
    has_enough_history = count("*").over(global_window) >= _MIN_TREND_MONTHS
    slope = when(
        has_enough_history, regr_slope(deseasonalized, step).over(global_window)
    ).otherwise(0.0)
    intercept = avg(deseasonalized).over(global_window) - slope * avg(step).over(
        global_window
    )
    trend = greatest(col("intercept") + col("slope") * step, lit(1.0))
    seasonal_index = F.sum(sales_count).over(month_window) / F.sum(trend).over(
        month_window
    )

    fit = monthly_counts.coalesce(1).withColumn("season", lit(1.0))
    for _ in range(_NUM_REFITS):
        fit = fit.withColumns({"slope": slope, "intercept": intercept}).withColumn(
            "season", seasonal_index
        )

    def predict_factor(month: Column) -> Column:
        projected_trend = greatest(col("intercept") + col("slope") * month, lit(0.0))
        return (
            projected_trend
            * coalesce(get("seasons", month), lit(1.0))
            / col("weighted_sales")
        )

    return fit.agg(
        F.max("slope").alias("slope"),
        F.max("intercept").alias("intercept"),
        array(
            *(F.max(when(month_of_year == month, col("season"))) for month in range(12))
        ).alias("seasons"),
        _recency_weighted_sales().alias("weighted_sales"),
    ).select(transform(sequence(lit(0), lit(11)), predict_factor))


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which minimizes expected absolute error and is 0 for slow-moving products."""
    return floor(mean + 1 / 3).cast("double")
