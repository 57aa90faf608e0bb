"""curbside: Spark jobs that clean, load and report on traffic tickets and hourly weather.

The package is organised by role:

* ``curbside.functions``  column expressions (token handling, number, date, time and flag parsing,
  case- and accent-insensitive text tests);
* ``curbside.sources``    file listings, header handling, raw line tables and CSV folder reads;
* ``curbside.operators``  table-level DataFrame operators (shaping, cleaning, grouping, joins);
* ``curbside.sinks``      typed table creation, checked appends, id assignment and JDBC export;
* ``curbside.plans``      the two load pipelines, the eight reports and further analyses;
* ``curbside.streaming``  incremental, restartable file loads with Structured Streaming;
* ``curbside.jobs``       entry points taking ``(spark, folder)`` for every job.
"""

__version__ = "0.1.0"
