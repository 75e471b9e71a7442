"""Text corpus preprocessing for language-model training: filtering, deduplication and encoding.

Operators take a DataFrame of documents with a ``text`` column and, where documents are compared, an
integer ``doc_id``. Operators that annotate rows overwrite columns with the same name as one of
their outputs and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
