"""Text corpus preprocessing for language model training: filtering, deduplication, encoding and packing.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise:

- Null text is treated as empty, and texts are never truncated.
- Each input row produces an output row. Empty input produces an empty result with the usual schema.
- A document is identified by its id and text. Rows that match on both are duplicates of one document
  and get the same result. A null id is a valid id and sorts first.
- Extra columns may have any name and never affect the result. When they are passed through, a result
  column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
