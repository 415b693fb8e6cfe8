"""Statistical models that detect likely data quality issues that rules cannot express."""
