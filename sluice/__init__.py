"""sluice: load nested, semi-structured customer records into flat, current tables on Spark.

The package is organised by role:

* ``sluice.functions``  - column expressions (name quoting, JSON encoding, payload checks)
* ``sluice.operators``  - DataFrame -> DataFrame transformations (flattening, dedup, upsert,
  lineage, profiling, sketches)
* ``sluice.sources``    - readers and writers (XML records, message topics, stored tables,
  load cursors)
* ``sluice.plans``      - batch jobs and reports composed from the above; each takes a
  ``SparkSession`` and the folder holding the input tables
* ``sluice.streaming``  - Structured Streaming jobs over message topics and landed files
"""

__version__ = "0.1.0"
