"""Operators that turn a raw text corpus into training data for a language model.

Unless an operator says otherwise, it takes a table of ``doc_id`` (an integer) and ``text`` and
returns all its rows with further columns. These rules hold for every operator:

- Other columns pass through, nulls included. One that has the name of a result is replaced.
- A null text counts as an empty one. Texts are always processed whole, in memory that is
  proportional to the longest.
- A document is an id with a text. Rows that repeat both get the same result.
- A row without an id is scored like any other, but is never matched against other rows.
- An empty table gives an empty table with the usual columns.

The code travels with the tasks, so executors need its dependencies but not the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
