"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and storage.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
