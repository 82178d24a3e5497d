"""Prepare a text corpus for training a language model: filter, deduplicate, decontaminate, tokenize and shard it.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Operators that evaluate documents preserve
all rows and columns and add one struct column, named by ``output``. As with ``withColumn``, it replaces any existing
column of that name; no other column names can collide. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle the Arrow UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
