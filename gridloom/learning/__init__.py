"""Models fitted to grids, using Spark to aggregate the data into fixed-size statistics."""
