"""Prepare text corpora for language-model training: scoring, cleaning, searching and sharding.

The operators take a DataFrame of documents with a ``text`` column and, where documents are
compared, a ``doc_id``. Unless its docstring says otherwise, each operator

- returns every input row once, with its other columns unchanged;
- overwrites any input column with the same name as one of its output columns;
- processes even a very long text in a single task, using memory proportional to its length;
- treats null text as an empty string, and returns an empty result for empty input.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
