"""footfold: football event-sequence analytics on Spark.

Raw match events go in; typed events, shot-anchored action series, model
features, goal probabilities, per-action values, player ratings, pitch heatmaps
and playing-style groups come out, each as a DataFrame job that partitions and
shuffles across a cluster instead of collecting events to one machine.

The few steps that run Python on executors (``mapInPandas`` over Arrow
batches) ship their functions by value, so executors need NumPy and pandas
but not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
