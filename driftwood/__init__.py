"""driftwood: everyday data-engineering jobs on Spark.

The package rebuilds a handful of day-to-day jobs as Spark DataFrame, SQL and
Structured Streaming code:

* lake backfill - read a ``yyyy/MM/dd`` foldered Parquet extract, turn the
  folder date into a column and rewrite the days in place;
* object purge - list, match and delete objects from a bucket manifest;
* table migration - widen a table with typed default columns at chosen
  positions, reconcile row counts and swap it in under its own name;
* document collections - load, scan and profile schemaless JSON documents;
* message streams - publish, consume, replay, validate and measure text,
  JSON and registry-framed Avro messages.

Sub-packages:

``sources``    readers and writers (tables, message envelopes, date trees,
               object listings, Avro files, collections)
``functions``  Column-level building blocks (path dates, JSON checks, Avro
               encoding, stable hashing)
``operators``  DataFrame -> DataFrame transformations
``plans``      end-to-end jobs over a folder of tables, including the jobs
               with side effects (rewrites, swaps, deletes)
``streaming``  Structured Streaming consumers and producers
"""

__all__ = ["session"]
