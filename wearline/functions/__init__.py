"""Column expressions shared by the operators (all built-in, JVM-side)."""

from wearline.functions.cleaning import finite_or_null, greatest_first, nan_to_null
from wearline.functions.classes import censored_life, life_class
from wearline.functions.costs import cost_of
from wearline.functions.histogram import histogram_center

__all__ = [
    "censored_life", "cost_of", "finite_or_null", "greatest_first", "histogram_center",
    "life_class", "nan_to_null",
]
