"""The jobs: each is a function of a SparkSession and the folder holding its input tables."""
