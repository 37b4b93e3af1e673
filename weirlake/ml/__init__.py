"""ML models built on the silver tables. Each is stored or evaluated alongside a simple baseline."""

from weirlake.ml.classifiers import payment_failure_model, repeat_purchase_model
from weirlake.ml.forecast import category_demand_forecast
from weirlake.ml.recommendations import product_recommendations
from weirlake.ml.segments import customer_segments

__all__ = [
    "category_demand_forecast",
    "customer_segments",
    "payment_failure_model",
    "product_recommendations",
    "repeat_purchase_model",
]
