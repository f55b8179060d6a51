"""Named jobs: each reads a folder of landed tables and returns the job's result."""
