"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and sharding.

Every operator takes a DataFrame with at least ``doc_id`` and ``text``. ``queries`` applies each one to a data
folder. Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires rerunning
that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
