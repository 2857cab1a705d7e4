"""Detect, report and mute personal data in call recordings and their transcripts using Apache Spark."""

import sys

from pyspark import cloudpickle

from callveil.settings import Settings

__all__ = ["Settings"]

# Pickle the few executor-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
