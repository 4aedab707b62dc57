"""Column expressions: text cleaning, dates, fingerprints and JSON inspection."""
