"""Operators that prepare language model training data from a document corpus.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* null text is treated as empty, and text is never truncated for performance;
* IDs may be null or duplicated, and each row is treated as a separate document;
* other columns pass through unchanged, except that an output column overwrites an input column of the same name;
* empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
