"""Text operators for preparing language-model training data.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any other columns) and the job that applies it to the
``documents`` table of a folder. Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their own code, so that the library need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
