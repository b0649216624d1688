"""DataFrame -> DataFrame building blocks of the scoring service's jobs."""
