"""chartsift: concept features from clinical notes, as Spark DataFrame jobs.

The library turns large collections of clinical notes into encounter-level
features: it cleans note text, finds lexicon concepts with regular
expressions, tags them with concept labels, selects the index encounters of
interest (the cohort) and summarises each one's earlier notes as model-ready
tables, with an optional audit table of every tagged match.

Every step is a plain ``DataFrame -> DataFrame`` function, so Catalyst plans
the whole build; reads and writes stay at the edges (``sources`` and
``plans.sinks``).
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's functions by value with every Python UDF, so
    # executors need not have the package installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
