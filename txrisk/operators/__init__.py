"""DataFrame -> DataFrame steps of the fraud jobs."""
