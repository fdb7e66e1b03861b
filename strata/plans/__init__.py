"""Named jobs: each takes a SparkSession and the folder holding the trip
tables, and returns the job's result as a DataFrame."""
