"""DataFrame -> DataFrame operators; each module covers one family of jobs."""
