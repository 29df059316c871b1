"""Models trained on sales data: churn, future spend, client segmentation, revenue forecasting and recommendations."""
