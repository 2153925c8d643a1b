"""Prepare a document corpus for language-model training: scoring, deduplication, scanning and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- Each row is a document and produces a result. ``doc_id`` is passed through, so it may be null or duplicated.
- Null text is treated as empty. Texts are read in full, so a task's longest text must fit in memory.
- Other columns are ignored, regardless of name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
