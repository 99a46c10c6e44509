"""Transform raw retail orders into bronze, silver and gold tables and downstream reports."""

__version__ = "0.1.0"
