"""Column expressions: text cleaning, match keys, money and severity tiers."""
