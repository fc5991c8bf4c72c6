"""filmpulse: Spark jobs that compare social film ratings with a film catalog.

The package turns a raw rating log (``user::movie::rating::epoch`` lines), the
JSON answers of a film catalog service and a quoted film ID list into typed
tables, and answers questions about genre and country preferences, attention
around release dates, preview effects and box office, all as DataFrame plans.

Layout:

* ``sources``    readers and writers for the raw tables and result files
* ``functions``  Column expressions that parse and normalise raw text
* ``operators``  reusable relational and statistical building blocks
* ``plans``      the study's queries, composed from the pieces above
* ``streaming``  Structured Streaming versions of ingestion and live results
* ``jobs``       one ``(spark, data_dir)`` entry point per published result
"""

__version__ = "0.1.0"
