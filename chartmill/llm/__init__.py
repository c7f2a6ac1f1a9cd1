"""Operators that prepare a text corpus for training a language model.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* Every input row is returned once, with all its columns plus the result columns. An input column with the same name
  as a result column is overwritten; all other columns pass through unchanged.
* Null text is treated as empty. Texts are processed whole, so task memory is proportional to the longest text.
* Rows with the same ID and text are one document and get the same result. Rows with the same ID and different
  texts are distinct documents, ordered by a hash of their text. Documents with a null ID sort last.
* An empty input produces an empty output.
* Words are split on ASCII whitespace: the space and the control characters from tab to carriage return.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with task closures and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
