"""Tables updated incrementally from streams of sales, registrations and exports.

Spreadsheet rows can arrive months late and must still be counted, so no stream uses a watermark.
Aggregates are kept in Spark's state store. Where state would be as large as the input (deduplicated
sales, visits, registrations), the stored table serves as state and each batch reads only the affected months.
"""
