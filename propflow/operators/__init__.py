"""DataFrame -> DataFrame building blocks for the crawl, store, stream and report jobs."""
