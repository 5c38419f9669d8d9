"""greenboard: continuous-integration test health analytics on Spark.

The package turns CI build-event logs, job records, API documents and the
commit feed into a fact table of test results, then ranks failing, flaky and
slow tests, measures green rates per commit and per owning team, builds
per-test histories and produces alert and report datasets.

Layout:
  sources/    readers for landed tables and documents, and table writers
  functions/  column expressions shared by the operators
  operators/  DataFrame-to-DataFrame operators (the analytics)
  plans/      named jobs that read a folder of tables and run the operators
  streaming/  incremental ingest and alert refresh with Structured Streaming
"""

__version__ = "0.1.0"
