"""Four staging models that clean and type the raw tables, and four marts built on them."""
