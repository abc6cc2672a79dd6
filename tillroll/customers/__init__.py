"""Customer value analysis: recency, frequency and monetary (RFM) scores, segments, and trends over time."""
