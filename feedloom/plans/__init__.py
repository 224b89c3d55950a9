"""Plans: end-to-end jobs from a feed folder or archive table to results and sinks."""
