"""Input schemas, readers for each input format, and storage for job outputs."""
