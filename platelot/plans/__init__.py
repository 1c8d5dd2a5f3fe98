"""Multi-stage jobs that read and write stored tables."""
