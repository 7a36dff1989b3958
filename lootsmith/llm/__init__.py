"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Task code is pickled by value and shipped with
each job, so executors need the third-party dependencies but not Lootsmith itself.
"""

import sys

from pyspark import cloudpickle

from lootsmith import errors

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
