"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed. Any module that task code
# references is serialized in full, so it must not import from the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
