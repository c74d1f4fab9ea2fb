"""Operators that prepare a corpus of text documents for training language models.

A *document* is a row with an integer ``doc_id`` and a ``text``. All operators follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- A *word* is a sequence of characters other than space, tab and ASCII line terminators.
- Operators read only the columns they specify, so extra columns may have any name. Filters pass
  them through unchanged.
- Empty input produces empty output.
- Results depend only on the input rows, not on their order or partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
