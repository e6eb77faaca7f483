"""nightledger: the end-of-day order-line report of a chain of parts stores, on Spark.

The report joins order headers and lines with their deliveries, stock records,
parts, stores and special-order sourcing (vendor purchases and transfers
between stores) into one row per sold or returned line with its cost and sale
amounts. It is rebuilt in full or refreshed for the orders changed on a day,
always staged completely before it replaces the stored report.
"""

__version__ = "0.1.0"
