"""Trainyard: Spark data pipelines for machine learning.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` the
training and scoring code, ``sources`` the readers and writers, ``plans`` the batch jobs built
from all of these, and ``streaming`` the jobs that serve live requests.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle Arrow functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
