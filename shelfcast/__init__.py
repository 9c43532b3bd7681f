"""shelfcast: demand forecasting and newsvendor ordering as Spark DataFrame jobs.

Raw invoice lines are cleaned into weekly product demand, profiled, turned into
past-only features, forecast at five quantile levels, and converted into order
quantities with the newsvendor rule. Orders are back-tested against ordering the
median forecast, and the savings are reported by product, price tier and cost
scenario. Every stage is a lazy DataFrame transformation, so Catalyst plans the
whole chain and nothing is pulled through the Spark driver except bounded
aggregates (cut-off dates, tree splits, one-row scalars).
"""

from shelfcast.params import (
    DEFAULT_COSTS,
    DEFAULT_CLEANING,
    DEFAULT_FEATURES,
    QUANTILE_LEVELS,
    CleaningRules,
    CostModel,
    FeatureSpec,
)

__all__ = [
    "DEFAULT_COSTS",
    "DEFAULT_CLEANING",
    "DEFAULT_FEATURES",
    "QUANTILE_LEVELS",
    "CleaningRules",
    "CostModel",
    "FeatureSpec",
]

import sys

from pyspark import cloudpickle

# Tasks receive the package's functions themselves, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
