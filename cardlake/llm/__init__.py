"""Operators that prepare a text corpus for training language models.

Each module holds one operator on DataFrames of documents or web pages;
``queries`` applies them to the tables of a folder and returns one row per
document or page.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
