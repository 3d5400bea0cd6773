"""Corpus preparation for LLM training: extraction, filtering, deduplication and packing.

Operators take a DataFrame with ``doc_id`` and ``text``, or with ``url`` or ``html`` for pages.
Unless documented otherwise:

- null text is treated as empty, and long text is never truncated;
- each input row produces one output row, so duplicates and null ids are preserved;
- other columns pass through, but a result column overwrites an input column with the same name;
- empty input produces an empty result with the same schema.

Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
