"""quayside: container-terminal batch analytics on Spark.

The library turns raw terminal extracts (container visits, gate moves, yard
moves, cargo-class lists, the yard layout, data-dictionary and data workbooks)
into staging tables, dimensions and monthly fact tables, and audits their key
integrity. Every job is a composition of DataFrame operations, so Catalyst
plans it and it scales with the cluster.

Layout:

* ``functions`` - column expressions (text, time, numbers).
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``sources``   - readers and writers: terminal extracts, CSV, workbooks,
  the versioned warehouse.
* ``plans``     - the jobs, one function per published table or report.
* ``streaming`` - Structured Streaming versions of the yard-move jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
