"""End-to-end jobs that read input paths, write output paths and return a run report."""
