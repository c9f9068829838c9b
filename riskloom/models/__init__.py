"""Classifiers, hyperparameter tuning and model packaging."""

import sys

from pyspark import cloudpickle

# Pickle this package's array code by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
