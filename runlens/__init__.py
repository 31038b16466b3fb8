"""runlens: batch SQL jobs and job-run analytics on Spark.

The package has two halves.

* Running work: one SQL statement with bound values, a list of statements,
  or a user PySpark function over catalog tables, plus the sinks and
  samplers that come with them (preview, limits, table writes, time
  slices, word count).
* Treating job history as data: the submission log (``job_runs``), the
  state-poll log (``run_polls``), the object store inventory with gzip
  driver logs (``store_objects``), applications and workflow tasks.  Every
  report is a Spark DataFrame plan over those tables.

Sub-packages:

``sources``    reading tables, object-store versions and gzip log trees
``functions``  column expressions (states, log decoding, text, options)
``operators``  reusable DataFrame operators (run status, sequences, ...)
``plans``      named jobs: one function of ``(spark, data_dir)`` each
``streaming``  Structured Streaming and incremental jobs

``runlens.jobs.all_jobs()`` lists the named jobs; ``python -m runlens`` runs
them from the command line.
"""

__version__ = "0.1.0"
