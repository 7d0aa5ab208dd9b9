"""Corpus preparation for language model training: filtering, deduplication, mixing and tokenisation.

Each module implements all or part of one DataFrame operator. ``queries`` applies the operators to the tables in
a source directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
