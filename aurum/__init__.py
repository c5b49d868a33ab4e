"""aurum: a PySpark gold-price warehouse loader.

Raw quotes (flat records, nested per-location documents and raw replies of a
quote service) are cleaned with exact leniency rules, standardised, and loaded
into a star schema (source, product type, location and time dimensions plus a
price fact table).  Every step is a DataFrame transformation on built-in Spark
functions; nothing iterates rows on the driver.
"""

__version__ = "0.1.0"
