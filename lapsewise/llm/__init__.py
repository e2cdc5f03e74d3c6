"""Prepare text corpora for training language models.

Document tables have an integer ``doc_id`` and a ``text`` column. Unless an operator says otherwise,
null text is treated as empty, rows with a null id are skipped, extra columns are ignored or passed
through unchanged regardless of their names, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks call by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
