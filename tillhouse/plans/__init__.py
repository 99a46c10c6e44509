"""End-to-end batch jobs that read a source, write the lake layers and publish the result."""
