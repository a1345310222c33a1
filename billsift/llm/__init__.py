"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, they follow these conventions:

- Null text is treated as an empty string, and a null ``doc_id`` is treated as a regular id.
- Rows with the same ``doc_id`` and ``text`` count as one document, and each row gets its result.
- Other columns are never read, so they cannot cause name collisions. Operators that filter or
  transform documents pass them through; reporting operators drop them.
- Text is never truncated, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors need only its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
