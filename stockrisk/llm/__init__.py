"""Text corpus preprocessing for language model training.

The operators take a documents table with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all handle edge cases the same way:

* Null text is treated as empty, and long texts are never truncated.
* Every row is a document, even if its ``doc_id`` is null or the row is a duplicate.
* Empty input produces empty output.
* Extra columns may have any name. A column with the same name as an output column is overwritten.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
