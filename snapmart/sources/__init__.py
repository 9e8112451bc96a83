"""Reading inputs and feeds, landing files, and storing tables."""
