"""DataFrame transformations for the download and statistics pipeline, shared by batch and streaming jobs."""
