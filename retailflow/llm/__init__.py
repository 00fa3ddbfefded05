"""Text corpus preparation for language model training: filtering, deduplication, search and mixing.

Document operators read only their documented columns, usually ``doc_id`` and
``text``, so other columns may have any name. A ``doc_id`` identifies one text:
rows with the same id are treated as one document and get the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
