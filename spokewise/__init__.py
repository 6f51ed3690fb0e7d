"""Sales warehousing and customer-churn analytics on Spark."""
