"""Histogram-based gradient-boosted regression trees, with histograms aggregated in Spark.

MLlib's boosting does not support leaf count limits, leaf value regularization, warm starts or
shared scans across fits, and the feature studies need all four. `examples` bins and merges the
rows, `growth` expresses a fit as a sequence of additive aggregation queries, `passes` runs the
queries of multiple fits together in Spark, and `ensemble` scores and stores the trees.
"""

__all__ = []
