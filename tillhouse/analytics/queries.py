"""Ready-to-run reports over the order history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, customers, kpis, products, sketches, trends
from tillhouse.functions.orders import order_year
from tillhouse.model.dimensions import dim_product
from tillhouse.model.inputs import read_cleaned_orders, materialize_orders
from tillhouse.sources import tables
from tillhouse.storage.lake import Lake


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI table: total sales, average profit and unique customers per region."""
    dashboard = kpis.kpi_dashboard(read_cleaned_orders(spark, data_dir))
    return Lake.scratch(spark).table("gold", "kpi_dashboard").write(dashboard)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs for every combination of region, category and year, with subtotals."""
    return kpis.kpi_cube(read_cleaned_orders(spark, data_dir))


def dashboard_headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's six company-wide headline KPIs in one row."""
    columns = ["customer_id", "product_id", "order_date", "quantity", "sales", "profit"]
    return kpis.headline_kpis(materialize_orders(spark, data_dir, *columns))


def avg_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average units per order, by region and order segment."""
    return kpis.basket_size(
        read_cleaned_orders(spark, data_dir), by=["region", "customer_segment"]
    )


def revenue_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue and revenue per order for each region."""
    return kpis.revenue_per_order(read_cleaned_orders(spark, data_dir))


def regional_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit, margin and share of company profit for each region."""
    return kpis.regional_profitability(read_cleaned_orders(spark, data_dir))


def refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refunds as a share of gross sales, per category and calendar year."""
    return kpis.refund_rates(
        read_cleaned_orders(spark, data_dir), by=["category", order_year()]
    )


def regional_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month sales growth for each region."""
    return trends.monthly_growth(read_cleaned_orders(spark, data_dir))


def regional_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's monthly change in sales by new, returning, retained and lost customers."""
    return trends.growth_bridge(read_cleaned_orders(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily sales per region, with 7-day moving average, year-to-date and prior-year sales."""
    return trends.daily_trend(read_cleaned_orders(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct customer count over the trailing 30 days, per region and trading day."""
    return trends.rolling_active_customers(read_cleaned_orders(spark, data_dir))


def quarterly_sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales to one column per quarter, by year, region and the product dimension's category."""
    columns = [
        "ingest_seq",
        "product_id",
        "region",
        "order_date",
        "sales",
        "category",
        "sub_category",
    ]
    orders = materialize_orders(spark, data_dir, *columns)
    return trends.quarterly_pivot(orders, dim_product(orders))


def repeat_customer_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of customers who order more than once, per region and calendar year."""
    orders = customers.filter_with_customer_and_date(
        read_cleaned_orders(spark, data_dir)
    )
    return customers.repeat_customers(
        orders.withColumn("year", order_year()), by=["region", "year"]
    )


def churn_risk_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers who have not ordered for more than 90 days."""
    return customers.churn_risk(read_cleaned_orders(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(read_cleaned_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first order month."""
    return customers.cohort_retention(read_cleaned_orders(spark, data_dir))


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count value segment transitions between each customer's consecutive orders, with the mean gap in days."""
    return customers.segment_transitions(read_cleaned_orders(spark, data_dir))


def top_product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the highest profit margin."""
    return products.top_margins(read_cleaned_orders(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per region and month, with their share of the group's sales."""
    return products.best_sellers(read_cleaned_orders(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by profit and assign ABC classes by cumulative share to show profit concentration."""
    return products.abc_classes(read_cleaned_orders(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought by the same customers, with their lift, for cross-selling."""
    return baskets.product_affinity(read_cleaned_orders(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return baskets.affinity_groups(read_cleaned_orders(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in customer purchases as candidates for product bundles."""
    return baskets.frequent_product_sets(read_cleaned_orders(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per region and month, and roll up without rereading the orders."""
    monthly_sketches = sketches.customer_sketches(read_cleaned_orders(spark, data_dir))
    return sketches.roll_up_customers(
        Lake.scratch(spark).table("gold", "customer_sketches").write(monthly_sketches)
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per category for comparison with the fixed segment thresholds."""
    return sketches.sales_percentiles(read_cleaned_orders(spark, data_dir))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter keys in the raw input, such as walk-in accounts and placeholder ids."""
    return sketches.find_heavy_hitters(
        tables.order_records(spark, data_dir), ["customer_id", "product_id", "order_id"]
    )


def audit_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of orders stratified by region, with weights for estimating totals."""
    return sketches.audit_sample(
        materialize_orders(spark, data_dir, "order_id", "region", "sales")
    )
