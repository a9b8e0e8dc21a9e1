"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and handles
edge cases the same way:

- Null text is treated as an empty string. Text is never truncated on read.
- Every input row gets its own result, including duplicate ids and duplicate rows.
- Null ids are preserved and sort last where order matters.
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the normal output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
