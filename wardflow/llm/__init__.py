"""Operators that turn a text corpus into training data for language models.

Nothing else in wardflow depends on this package. All operators follow three conventions:

* Null text is treated as an empty string, and text is never truncated, regardless of length.
* A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
* An operator that returns its input rows preserves their other columns, regardless of name. A column is
  overwritten only if its name matches one of the operator's output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle the numpy kernels by value with their tasks, so executors don't need wardflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
