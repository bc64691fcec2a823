"""immunage: a PySpark engine for cohort immune-ageing and influenza-surveillance analytics.

Raw cell, repertoire, expression, surveillance and vaccine-effectiveness tables are turned
into a weekly immune ageing index, aligned with surveillance per country, and analysed with
statistics and forecasts.  Every job is a lazy ``DataFrame -> DataFrame`` composition; the
modules are:

* ``sources``   declared schemas, table readers, report and matrix readers, stage writers
* ``functions`` column expressions (lenient parsing, encodings, calendar helpers) and the
                small numeric helpers that run inside Arrow batches
* ``operators`` reusable relational operators (keyed z-scores, entropy, as-of interpolation,
                windows, statistics, batch correction, forecasting models)
* ``plans``     the named jobs, each ``(spark, data_dir) -> DataFrame``
* ``streaming`` Structured Streaming intake jobs with checkpointed progress
"""

import sys

from pyspark import cloudpickle

from immunage.session import build_session, stage_root

# Functions of this package that run inside Python workers (pandas UDFs, grouped maps) are
# shipped by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "stage_root"]
