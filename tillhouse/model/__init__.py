"""Bronze, silver and gold table definitions, each a transformation of the previous layer."""
