"""Business rules for the raw, refined, curated and audit layers, as DataFrame transformations."""
