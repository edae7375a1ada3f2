"""Trade and account data processing on Spark: raw, refined and curated layers with audit checks."""

__version__ = "0.1.0"
