"""wardflow: hospital-records data jobs on Apache Spark.

The library turns a hospital information system's tables into catalog feeds
and nested clinical documents, validates and applies requests received from
an electronic medical record system (treatment sheets, prescriptions, service
orders, imaging results, returns), reports on stock, beds, census and costs,
and captures, routes and reconciles changes between the two systems.

Layout:

* ``sources``   -- table schemas and readers, request parsing, sinks.
* ``functions`` -- reusable column expressions.
* ``operators`` -- DataFrame -> DataFrame transforms, one per business job.
* ``plans``     -- jobs that read the tables from a folder and run operators.
* ``streaming`` -- Structured Streaming forms of the change and inbox jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

# Ship this package's code with every Python function Spark runs in its
# workers (applyInPandas, mapInPandas), so executors need no installed copy.
import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
