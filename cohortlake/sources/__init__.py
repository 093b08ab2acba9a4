"""Raw release tables, release choice, comma-separated input and tab-separated export."""
