"""labrador: clinical laboratory results, from hospital feeds to study forms, on Spark.

The package is a set of DataFrame-to-DataFrame jobs:

* ``sources``    read feeds, extracts and the working tables with declared schemas;
* ``functions``  column expressions shared by the jobs (id cleaning, time parsing, ranking);
* ``operators``  the domain jobs: controls, roster, validation, mapping, duplicates,
                 slot allocation, load cells, re-queueing, reports and grading;
* ``plans``      composed runs (validate, route, place, export, reconcile) and the
                 named jobs that read a folder of tables;
* ``streaming``  the same ingest rules driven by Structured Streaming.
"""

__version__ = "0.1.0"
