"""Operators that turn raw text into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text``. Nothing else in starsift imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy, pyarrow and xxhash installed but not starsift.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
