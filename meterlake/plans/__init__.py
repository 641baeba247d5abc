"""Jobs that build and maintain the lakehouse tables.

Each module has three kinds of functions: DataFrame transformations; pipeline steps that take a
:class:`~meterlake.plans.run.RunContext` and write a table; and standalone jobs that take ``(spark, input_dir)``,
run in a temporary lakehouse and return the data they wrote.
"""
