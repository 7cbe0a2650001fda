"""dealflow: batch and streaming analytics for a daily-deals marketplace on Spark.

The package turns raw deal copy, link lists, warehouse text exports, daily
purchase feeds and the typed ``deals`` / ``purchases`` tables into counts,
rankings, clusters and recommendations.  Every operator takes and returns a
Spark ``DataFrame`` so that Catalyst plans the whole job and the data work
stays on the executors.

Layout:

* ``functions``  column expressions (tokens, warehouse text codec, coordinates,
  implicit ratings)
* ``sources``    file formats (text, delimited, LZO, Avro) and catalog tables
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      the end-to-end jobs, one function per job, each taking
  ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
