"""feedworks: change-data-capture replication and social-post enrichment on Spark.

The library is a set of Column functions (``feedworks.functions``), DataFrame
operators (``feedworks.operators``), readers and writers (``feedworks.sources``),
Structured Streaming jobs (``feedworks.streaming``) and end-to-end jobs over a
folder of Parquet tables (``feedworks.plans``).
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send the package's functions and classes to Python workers by value.

    UDFs and model backends then run on executors where the package is not
    installed, such as a local session started from a source checkout.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
