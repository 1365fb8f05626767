"""End-to-end batch jobs that read inputs and publish an output directory."""
