"""Customer and sales analytics for service businesses, from spreadsheet exports to the morning report."""

__version__ = "0.1.0"
