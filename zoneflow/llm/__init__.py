"""Prepare text corpora for language-model training: extraction, filtering, deduplication, scoring and packing."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, Arrow and the tokenizer libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
