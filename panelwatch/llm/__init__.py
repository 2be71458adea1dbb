"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and the corpus query that applies
it to a whole table.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# functions that run in tasks travel with their code, so workers need no copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
