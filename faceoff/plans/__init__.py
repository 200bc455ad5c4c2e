"""The analyses: functions from DataFrames to a DataFrame, with reference SQL beside them."""
