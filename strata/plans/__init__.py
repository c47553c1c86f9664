"""Jobs of each business domain, composed from sources and operators.

Every public job takes ``(spark, data_dir)`` plus keyword parameters and returns a DataFrame.
"""
