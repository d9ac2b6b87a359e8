"""Corpus preparation for LLM training: filtering, deduplication, source mixing and sequence packing.

Operators are functions on DataFrames; ``queries`` applies them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
