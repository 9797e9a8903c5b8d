"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

Documents have ``doc_id`` and ``text`` columns. Unless an operator states otherwise, words are
delimited by ASCII whitespace and null text is treated as empty. Operators that report on
documents return one row per input row and ignore other columns. Operators that filter or
rewrite documents preserve the input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
