"""reachlens: audience, activity and text analytics for social data on Apache Spark.

Every public function takes DataFrames (or a session and paths) and returns a
DataFrame. Relational work is declared with the DataFrame API so that Catalyst
prunes columns, pushes filters into the Parquet scan and plans partial
aggregation; models are trained with Spark MLlib.
"""

__version__ = "0.1.0"
