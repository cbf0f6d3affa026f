"""Preparation of text corpora for training: filtering, deduplication, tokenising and packing."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
