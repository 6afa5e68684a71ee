"""End-to-end jobs that read from and write to storage paths. Invoked by the CLI."""
