"""Text preprocessing operators for language model training; `jobs` applies them to whole tables.

Nothing else in the library imports this package. See the README in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
