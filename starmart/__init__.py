"""starmart: a retail star-schema warehouse built from messy extracts, as Spark DataFrame jobs.

Layers:

* ``starmart.functions``  column expressions (match keys, parsers, rule classifiers, exact rounding)
* ``starmart.sources``    declared schemas, raw readers, staging landing and table writers
* ``starmart.operators``  generic table jobs (latest snapshot, dense surrogate keys, lookups,
                           allocation over a weighted bridge, shares, audits, merges, sketches)
* ``starmart.plans``      the retail warehouse: dimensions, the order fact, reports and audits
* ``starmart.streaming``  the order fact and data-gap counts maintained from a stream
* ``starmart.jobs``       one function per named job, taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
