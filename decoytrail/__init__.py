"""Sample, match and audit snapshots of large networks on Apache Spark."""

import sys

from pyspark import cloudpickle

from decoytrail.settings import AuditSettings

__all__ = ["AuditSettings"]

# Pickle the few Python functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
