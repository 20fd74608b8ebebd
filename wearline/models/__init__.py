"""Models not available in MLlib. Spark distributes the rows, and tasks process them in batches with NumPy."""
