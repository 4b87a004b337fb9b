"""Measure the impact of a road toll on rideshare and taxi trips with Apache Spark."""

import sys

from pyspark import cloudpickle

from cordonlens.config import (
    Boosting,
    Clustering,
    DateRange,
    MatchedPeriods,
    Sampling,
    Study,
    TripLimits,
)

__all__ = [
    "Boosting",
    "Clustering",
    "DateRange",
    "MatchedPeriods",
    "Sampling",
    "Study",
    "TripLimits",
]

# Pickle executor-side functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
