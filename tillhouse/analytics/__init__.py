"""Reports over cleaned orders. Each function takes silver or fact rows and returns a DataFrame."""
