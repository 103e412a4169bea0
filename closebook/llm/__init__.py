"""Text preprocessing for LLM training: archives, filtering, deduplication, chat formats and tokenisation."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
