"""Data models shared by jobs and reports: events, prices, USD valuation and ledger transfers."""
