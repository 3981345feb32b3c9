"""tallykit: clean messy sales exports and answer business questions on Spark.

Modules:

- ``sources``: Parquet tables, CSV text and files, spreadsheet workbooks, the
  CSV sink and the table catalog with SQL access.
- ``functions``: column expressions shared by the operators (exact rounding,
  lenient number and date parsing, Unicode trimming, name normalising).
- ``operators``: DataFrame-to-DataFrame operators: profiling, cleaning,
  breakdowns and windows, dashboard summaries, record versioning and checks,
  estimates and models.
- ``plans``: the jobs run over the project's tables, one function each.
- ``streaming``: the incremental versions of the sales jobs.
"""
