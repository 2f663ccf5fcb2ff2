"""Employee file processing: reports, master table, validation and summaries. All 37 fields are kept as raw strings."""
