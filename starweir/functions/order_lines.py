"""Internet order line metrics, defined once to keep them consistent across jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from starweir.functions.dates import calendar_days_between


def net_amount() -> Column:
    """Return the sales amount minus tax and freight, or null if any of the three is null."""
    return col("sales_amount") - col("tax_amt") - col("freight")


def shipping_days() -> Column:
    """Return the calendar days from order to shipment, or null if the line has not shipped."""
    return calendar_days_between("order_date", "ship_date")
