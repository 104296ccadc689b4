"""Booking analytics on Spark: the diagnostic-lab operations report and its companion jobs."""
