"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text`. All operators share these rules:

- Null text is treated as an empty string, and empty input produces an empty result.
- Other columns are never read. When they are passed through, a result column replaces an
  input column of the same name.
- Rows with the same `doc_id` and `text` are redeliveries of one document. They are not treated
  as duplicates of each other, and each gets the same result.
- Rows that share a `doc_id` but differ in `text` are different documents. A null `doc_id` sorts
  last.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
