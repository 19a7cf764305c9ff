"""LLM training data preparation: filtering, deduplication, decontamination, tokenization and search.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Other columns pass through regardless of name, unless a result column of the same name replaces them.
- ``doc_id`` may be null or duplicated. When only one of several documents is kept, it is the one with the
  smallest id, with nulls sorted last. Ties are broken by a hash of the text.
- An empty DataFrame produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
