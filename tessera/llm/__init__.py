"""Preparation of text corpora for language-model training.

Every module holds one operator on DataFrames. Functions that run inside
tasks are sent to the executors with their code, so executors need no
installed copy of this package.
"""

import sys

from tessera.context import ship_by_value

ship_by_value(sys.modules[__name__])
