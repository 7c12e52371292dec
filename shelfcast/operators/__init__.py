"""DataFrame -> DataFrame operators of the forecasting workload."""
