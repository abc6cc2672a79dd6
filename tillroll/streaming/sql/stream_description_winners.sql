-- uses: ledger_with_feed
FROM {dominant_descriptions over ledger_with_feed}
