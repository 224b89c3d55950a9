"""Sources: raw feed tables, comma-separated files and zip archives."""
