"""Corpus preparation for language-model training: one module per operator.

Every operator takes and returns DataFrames; :mod:`chartwright.llm.jobs` holds
the runnable queries over a folder of tables. Nothing else in the library
imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
