"""Text corpus preparation for language model training.

Operators read documents from the ``doc_id`` (integer) and ``text`` columns. Each input row is
treated as a separate document, even if its id is null or duplicated. When an operator passes input
columns through, output columns overwrite input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
