"""Store and query the history of flows and transactions."""
