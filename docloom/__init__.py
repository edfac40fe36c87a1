"""Load Spark tables into search indexes and other document targets.

Code that runs on executors (the ordered batching pass, the bulk writer, the
JSON reason function) is pickled by value, so executors need no installed
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
