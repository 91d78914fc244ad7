"""Data quality audits that report feed issues and how a load handles them."""
