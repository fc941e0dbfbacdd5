"""Feature preparation, least squares, nearest neighbours and model metrics."""
