"""Quality gates that validate a load before it goes live, and audits that diagnose data quality issues."""
