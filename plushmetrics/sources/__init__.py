"""Reading the shop's raw tables and loading them into clean tables."""
