"""Operators that prepare a text corpus for training language models.

All document operators follow these conventions:

- They read an integer id column and a text column, by default ``doc_id`` and ``text``. All other
  columns are ignored, regardless of name.
- Null text is treated as an empty string. Text is never truncated.
- Rows with a null id are dropped.
- Rows with the same id must be exact duplicates. Each operator documents how it handles them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
