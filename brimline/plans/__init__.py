"""Jobs that read and write storage: the six batch stages and the incremental loads."""
