"""Cluster execution utilities: SparkSession setup, shared temporary storage and balanced partitioning."""
