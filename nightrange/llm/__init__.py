"""Preparing text corpora for language-model training: counting, mixing, deduplicating,
scanning, storing and searching documents at cluster scale.

Functions that run inside Python workers are sent with their code, so executors
need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
