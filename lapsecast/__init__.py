"""Churn and time-to-churn analytics for mobile wallets, on Apache Spark."""

import sys

from pyspark import cloudpickle

from lapsecast.settings import Period, Study
from lapsecast.sources.wallet import WalletData

# Pickle the few helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Period", "Study", "WalletData"]
