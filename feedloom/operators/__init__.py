"""DataFrame-to-DataFrame transformations shared by the batch queries and streaming jobs."""
