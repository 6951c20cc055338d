"""Preparation of text corpora and vectors for training language models.

Each module holds one operator over DataFrames: language identification,
toxicity and quality scores, licence notices, line and document
deduplication, source mixing, sequence packing and vector search.
``queries`` binds them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so the package need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
