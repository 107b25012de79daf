"""rapport: social-network analytics on Apache Spark.

The library analyses three tables of a social network -- profiles,
friendships and profile-page visits -- plus a profile change feed, raw CSV
export lines and a country reference list.  Every analysis is a function
from DataFrames to a DataFrame built from Spark's own relational operators,
so Catalyst can prune, push down and re-plan it at any scale.

Layout:

* ``rapport.schemas``    declared schemas of every input table
* ``rapport.sources``    readers: Parquet tables, CSV export files and lines
* ``rapport.sinks``      writers: headerless TSV, partitioned and versioned tables
* ``rapport.functions``  column expressions shared by the analyses
* ``rapport.operators``  reusable relational building blocks
* ``rapport.plans``      the named analyses, as pure DataFrame functions
* ``rapport.jobs``       runnable jobs: read tables, run a plan, write results
* ``rapport.streaming``  Structured Streaming jobs over the visit and change feeds
"""

__version__ = "0.1.0"
