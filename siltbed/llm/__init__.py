"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text`. Each module implements one operator and documents how it handles null,
empty, duplicate and conflicting input. No operator truncates its input texts, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
