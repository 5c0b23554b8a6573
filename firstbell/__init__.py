"""Analytics on initial public offerings (IPOs), built on PySpark.

* ``functions``: column expressions for parsing messy text.
* ``operators``: ``DataFrame -> DataFrame`` transformations for ingestion, cleaning, returns and analysis.
* ``ml``: features, classifiers, scoring and evaluation.
* ``streaming``: the same results, updated incrementally as rows arrive.
* ``sources``: input tables, persisted tables, CSV files and reports.
* ``plans``: predefined jobs that take a session and a data directory.
"""

__version__ = "0.2.0"
