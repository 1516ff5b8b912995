"""Operators that turn a crawl into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. A *word* is a run
of characters other than ASCII whitespace (space, and tab through carriage return). A null text
has no words. Texts are processed in full regardless of length, and empty input produces
empty output. Each operator documents how it handles null or duplicate ids and extra columns.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
