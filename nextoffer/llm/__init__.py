"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Texts are never truncated, and invalid
UTF-8 bytes are decoded as replacement characters. Other columns, regardless of name, are ignored by
reports and passed through by filters and redactions. Empty input produces an empty result. Nothing
else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
