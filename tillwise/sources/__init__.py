"""Reading raw sources and storing tables."""
