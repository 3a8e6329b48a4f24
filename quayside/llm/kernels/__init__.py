"""Array kernels that Spark tasks apply to one bounded-size batch of rows at a time."""
