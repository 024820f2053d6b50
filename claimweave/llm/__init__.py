"""Operators that turn a text corpus into training data for language models.

Nothing else in claimweave imports this package. Unless documented otherwise, each input row is a
separate document, null text is treated as empty, and an added column replaces an input column of
the same name. A task holds a few megabytes of text at a time, or one document if that is larger.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
