"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame with a ``text`` column and follows these conventions:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Operators that add columns return one row per input row, including duplicates. Other columns pass
  through unchanged, including nulls; an added column overwrites any column of the same name.
- Operators that drop rows or rewrite ``text`` return exactly the input columns.
- Empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
