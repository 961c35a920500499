"""Operators that turn raw documents into training data for language models.

They filter, deduplicate, decontaminate, redact and pack text. Spark handles partitioning and
shuffles; within each task, NumPy and Arrow process batches of bounded size.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
