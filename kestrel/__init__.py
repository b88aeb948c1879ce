"""kestrel: batch and streaming analytics jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``sources``   - readers and writers (tables, files, JDBC, catalog, typed schemas)
* ``functions`` - column expressions (tokenizing, log-line parsing, strict number and date parsing)
* ``operators`` - reusable DataFrame -> DataFrame building blocks (aggregation, ranking, joins, sets)
* ``plans``     - the jobs themselves, each a function of a SparkSession and an input folder
* ``streaming`` - Structured Streaming jobs and the helpers that run them to completion
"""

__all__ = ["session"]
