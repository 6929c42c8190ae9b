"""sellerlens: marketplace unit economics, credit-rule screening and demand
forecasting as Spark DataFrame jobs.

Layout:

* ``sources``   - declared table schemas, readers, JSON page and sheet parsing, sinks
* ``functions`` - Column expressions and the rule tables they use
* ``operators`` - DataFrame -> DataFrame building blocks (stock, allocation, ledger,
                  scoring statistics, series transforms, per-series model fits)
* ``plans``     - named jobs of (spark, data_dir) that read the tables and compose operators
* ``streaming`` - the incremental daily-stock job
"""

__version__ = "0.1.0"
