"""Composed jobs. Each public function takes a SparkSession and the folder
holding the input tables and returns a DataFrame."""
