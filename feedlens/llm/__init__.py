"""Prepare a text corpus for training language models: filter, deduplicate, redact, mix and tokenize it.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Null text is treated as an empty string, and text is never truncated, regardless of length.
* Row-wise operators return their input with columns added. Duplicate rows are preserved, nulls in other columns
  pass through, and an added column overwrites any input column of the same name.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
