"""LLM training data preparation: filtering, deduplication, mixing and tokenization.

A *document* is a row with an integer ``doc_id`` and a ``text``. A *word* is a sequence of
characters other than ASCII whitespace (space, and tab through carriage return). Columns added by an
operator overwrite input columns with the same names; all other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
