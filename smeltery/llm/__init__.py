"""Text preprocessing for language model training: filtering, deduplication, scoring and mixing.

Documents are rows with an integer `doc_id` and a `text` column. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
