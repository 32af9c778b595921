"""Preparation of text and embedding corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to a folder of
tables. Code that runs in Python workers is shipped with the job, so executors need the
third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
