"""Table storage locations and overwrites that never expose partially written data."""
