"""strata: layered (bronze, silver, gold) data pipelines on Spark.

The package lands a paged JSON directory API as dated raw snapshots (bronze),
refines them into partitioned, documented tables (silver), aggregates those into
reporting tables (gold), and checks and profiles every layer.  Every operator is
a function over Spark DataFrames, so Catalyst plans the work and the same code
runs on a laptop or a cluster.

Subpackages:

* ``functions``  column expressions (dates, text cleaning, JSON kinds)
* ``sources``    readers: layer tables, landed page files, the paged API
* ``sinks``      writers: partitioned appends, date replacement, page landing
* ``operators``  DataFrame-to-DataFrame operators: projections, counts,
                 profiles, quality checks, history
* ``plans``      layer jobs (bronze, silver, gold, end to end) and the catalog
* ``streaming``  incremental loading of landed files
"""

__version__ = "0.1.0"
