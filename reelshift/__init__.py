"""Migration, reporting, mutation and integrity checks for a film-rental database, on Spark.

The package moves the normalised tables of a chain of video stores into typed, keyed
tables, builds denormalised report tables, answers the standing business questions,
applies updates and cascading deletes as set-based transformations and checks the
results. Everything is expressed with the DataFrame API so that Catalyst plans it and
the work is spread over the cluster.

Layout:

- ``schema``: declared source tables, migration targets and parent-child edges.
- ``sources``: reading source tables, the snapshot table store and text export.
- ``functions``: column expressions (UUID re-keying, type conversion, names, labels).
- ``operators``: reusable DataFrame operators (latest row per key, upsert, top-k,
  cascading delete, multiset comparison).
- ``plans``: the jobs a user runs, each a function of ``(spark, source, ...)``.
- ``streaming``: Structured Streaming jobs over arriving rental rows.
"""

__version__ = "0.1.0"
