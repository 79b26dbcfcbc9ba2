"""dockyard: clean, check, load and report on transactional deliveries with PySpark.

Deliveries of customers, orders and order lines arrive as raw text. dockyard
normalises them, splits off every row that breaks a rule (keeping the row and
its reason), checks keys and references against both the batch and what is
already stored, appends the clean rows to typed landing tables and publishes
sales and data-quality reports over them. Everything runs as Spark DataFrame
plans; nothing is collected to the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
