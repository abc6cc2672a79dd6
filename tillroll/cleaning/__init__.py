"""Invoice line cleaning: text normalization, canonical product descriptions, issue categories and quality flags."""
