"""In-memory data structures that each task builds over its own bounded subset of rows."""
