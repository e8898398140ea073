"""Preparation of text corpora for language-model training.

Functions that run on executors are sent there with their code, so a cluster needs
only the libraries they use, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
