"""Corpus preprocessing for language model training: filtering, deduplication and packing.

Operators take a DataFrame with ``doc_id`` (long) and ``text`` and ignore all other columns,
regardless of name. Unless documented otherwise:

- null text is treated as an empty string, and long texts are never truncated;
- empty input produces an empty result with the usual schema;
- operators that process each text independently return one row per input row;
- operators that compare documents use ``doc_id`` as the key and tie-breaker; see
  :func:`clinimart.llm.corpus.deduplicate_by_doc_id`.
"""

import sys

from pyspark import cloudpickle

from clinimart import arguments

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(arguments)
