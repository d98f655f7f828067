"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns; some also require ``lang``
and ``source``. The rest of Keywarden doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
