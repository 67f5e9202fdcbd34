"""ledgerloom: payment back-office processing and analytics on Spark.

The package turns the work of a small payment back office -- sign-ups,
payment admission, processor scoring, staff decisions, audit trails,
reports and monitoring dashboards -- into DataFrame jobs that answer for
every account, payment or series in one pass.

Layout:

* ``sources``   -- fixed table schemas, loading, raw JSON body decoding.
* ``functions`` -- reusable column expressions and skew-safe ranking.
* ``operators`` -- pure DataFrame -> DataFrame jobs, batch and streaming.
* ``plans``     -- ``(spark, base_dir)`` entry points and jobs that write.
* ``streaming`` -- Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    # Functions run on executors (body decoding, reply classification,
    # scorers) are pickled together with this package's code, so executors
    # need no separate installation of it.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
