"""Text preparation for language model training: extraction, filtering, mixing and sharding.

Documents are rows with an integer `doc_id` and a `text` column. Nothing else in the library depends
on this package, and it is the only one that runs Python on executors.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy and Arrow installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
