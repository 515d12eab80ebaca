"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with `doc_id` and `text` columns. Unless documented otherwise, null text is
treated as empty, each input row produces its own result, empty input produces empty output, and
added columns overwrite input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the array kernels by value so executors do not need this package installed.
# Kernels must therefore not reference code outside this subpackage.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
