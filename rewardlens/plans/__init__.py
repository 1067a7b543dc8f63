"""The audit and related reports. Each report is a function of a SparkSession and a source."""
