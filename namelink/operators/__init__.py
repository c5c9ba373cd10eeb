"""DataFrame -> DataFrame operators of the linking job."""
