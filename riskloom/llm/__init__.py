"""Build a language model training corpus from web pages and documents.

Nothing else in the library depends on this package. Its operators read only the columns they reference, so other
columns can have any name. Reports return one row per input row, including duplicates, and filters preserve all
columns of the rows they keep. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
