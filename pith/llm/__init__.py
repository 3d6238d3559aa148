"""Operators that turn a raw corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Null text is treated as an empty string, and empty
input produces empty output. Reporting operators return only their documented columns; operators
that filter or rewrite documents preserve every input column, regardless of its name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
