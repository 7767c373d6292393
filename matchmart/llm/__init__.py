"""Operators that prepare text corpora for training language models. See README.md in this folder.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column; pages have ``page_id``,
``url`` and ``html``. Operators read only these columns, so extra columns may have any name. The
``drop_*`` functions pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
