"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Each operator documents how it handles
nulls, duplicate rows and other edge cases. Operators that add columns overwrite existing columns of
the same name and leave all others unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task. Executors need numpy, pyarrow and
# xxhash installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
