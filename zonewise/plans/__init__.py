"""Whole jobs over a folder of telemetry tables.

Every job takes ``(spark, folder)`` and returns a lazy DataFrame; nothing is
collected to the driver.
"""
