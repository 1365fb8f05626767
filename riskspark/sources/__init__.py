"""Read inputs and publish outputs on any file system that Spark supports."""
