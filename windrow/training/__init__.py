"""Model training. Examples stay on the executors; the driver collects only weights and sums."""
