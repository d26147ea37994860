"""Registry of reports that can be run by name from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import articles, baskets, customers, sales, sketches
from tillhouse.models import (
    ages,
    communities,
    demand,
    product_groups,
    recommendations,
    repurchase,
    segments,
)
from tillhouse.plans import amendments, export, marts, paging, repairs, staging
from tillhouse.quality import checks, consistency, profiles, purchases, reports

Report = Callable[[SparkSession, str], DataFrame]

# These reports read the star schema, so they accept a built warehouse or a directory of raw extracts.
STAR_SCHEMA_REPORTS: tuple[Report, ...] = (
    marts.top_n_preview,
    paging.page_rows,
    export.export_wide_fact,
    checks.check_unique_key,
    purchases.boundary_month_audit,
    purchases.repeated_purchase_lines,
    purchases.price_outliers,
    consistency.orphan_keys,
    consistency.dimension_conflicts,
    consistency.article_code_conflicts,
    sales.daily_sales_trend,
    sales.monthly_sales_growth,
    sales.sales_change_bridge,
    sales.product_hierarchy_rollup,
    sales.customer_segment_cube,
    articles.top_articles_monthly,
    articles.article_abc_classes,
    articles.article_markdowns,
    articles.product_families,
    customers.customer_rfm,
    customers.cohort_retention,
    customers.customer_flow_monthly,
    customers.customer_purchase_profile,
    baskets.basket_summary_monthly,
    baskets.articles_bought_together,
    baskets.article_affinity_groups,
    baskets.article_pagerank,
    baskets.frequent_type_sets,
    baskets.similar_articles_by_buyers,
    sketches.approx_sales_monthly,
    sketches.approx_rolling_customers,
    sketches.approx_price_quantiles,
    sketches.approx_heavy_keys,
    recommendations.recommend_articles,
    segments.customer_clusters,
    communities.customer_communities,
    repurchase.predict_repurchase,
    ages.impute_customer_age,
    product_groups.classify_product_group,
    demand.forecast_group_demand,
    demand.price_elasticity,
)

# These reports read the source data directly, so they require a directory of raw extracts.
EXTRACT_REPORTS: tuple[Report, ...] = (
    profiles.null_profile,
    profiles.batch_null_profile,
    profiles.run_summary,
    reports.qa_report_text,
    checks.check_column_contract,
    checks.coercion_losses,
    staging.rejected_transactions,
    repairs.repair_rejected_lines,
    purchases.late_line_audit,
    sketches.approx_column_cardinality,
    amendments.customer_history,
    sales.sales_by_status_at_purchase,
)

REPORTS: dict[str, Report] = {
    report.__name__: report for report in (*STAR_SCHEMA_REPORTS, *EXTRACT_REPORTS)
}
