"""starmart: a sales data warehouse and analytics library on Apache Spark.

Raw CRM and ERP extracts are loaded into a bronze layer, cleansed into a silver
layer and published as a gold star schema (two dimensions and a sales fact).
On top of the star sit exploration queries, rankings, trend analyses, a
customer and a product report, data-quality checks and a few estimators.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
the whole query; reading and writing stay at the edges (``sources`` and
``plans.warehouse``).  ``starmart.jobs`` wraps each query as a function of
``(spark, source_dir)`` for scheduled runs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
