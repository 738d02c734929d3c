"""Training corpus preparation: filtering, redaction, scoring, tokenization and sharding.

Every operator takes a DataFrame of documents with a ``text`` column and an integer ``doc_id``.
Operators named ``with_...`` preserve all rows and columns and add their own output columns,
replacing any input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
