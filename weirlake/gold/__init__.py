"""Gold layer: reporting tables built from silver."""

from weirlake.gold.baskets import (
    frequent_product_sets,
    gold_product_pairs,
    product_copurchase_rank,
)
from weirlake.gold.buyers import approx_distinct_buyers
from weirlake.gold.customers import (
    gold_cohort_retention,
    gold_customer_lifetime_value,
    gold_customer_rfm,
)
from weirlake.gold.gate import gold_quality_gate
from weirlake.gold.incremental import gold_incremental_refresh
from weirlake.gold.lineage import gold_order_lineage
from weirlake.gold.order_summary import gold_order_summary
from weirlake.gold.payments import (
    gold_order_payment_balance,
    gold_payment_methods,
    payment_double_charges,
)
from weirlake.gold.products import gold_product_sales, gold_top_products
from weirlake.gold.sales import gold_daily_sales, gold_order_lines, gold_sales_cube
from weirlake.gold.sample import customer_sample_extract
from weirlake.gold.stock import gold_inventory_position, gold_stock_cover

__all__ = [
    "approx_distinct_buyers",
    "customer_sample_extract",
    "frequent_product_sets",
    "gold_cohort_retention",
    "gold_customer_lifetime_value",
    "gold_customer_rfm",
    "gold_daily_sales",
    "gold_incremental_refresh",
    "gold_inventory_position",
    "gold_order_lineage",
    "gold_order_lines",
    "gold_order_payment_balance",
    "gold_order_summary",
    "gold_payment_methods",
    "gold_product_pairs",
    "gold_product_sales",
    "gold_quality_gate",
    "gold_sales_cube",
    "gold_stock_cover",
    "gold_top_products",
    "payment_double_charges",
    "product_copurchase_rank",
]
