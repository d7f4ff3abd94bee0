"""Operators that prepare text for training language models.

Each module holds one operator with its own interface over DataFrames;
``queries`` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions with the job, so that workers need not have it on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
