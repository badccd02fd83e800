"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a thin job of
``(spark, tables_dir)`` that applies it to a whole table.  Tasks carry the code
of this package with them, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
