"""Operators that prepare web-scale text for language-model training.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and one query function of ``(spark, source_dir)`` that applies
it to the whole table it is meant for.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
