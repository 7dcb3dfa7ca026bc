"""Names and labels shared by every job.

The header names, zone labels and notice texts below are the ones the
sensor and registry uploads and downstream consumers use; they are fixed
by the upload format.
"""

# Byte-order mark that often prefixes the first header of an uploaded file.
BOM = "﻿"

# Sensor CSV headers, in their usual file order.
ID_HEADER = "Device ID"
SPEED_HEADER = "Speed (km/h)"
POWER_HEADER = "Power (watts)"
ELEVATION_HEADER = "Elevation (m)"
SENSOR_HEADERS = (ID_HEADER, SPEED_HEADER, POWER_HEADER, ELEVATION_HEADER)

# Registry CSV headers.
CYCLIST_HEADER = "Cyclist"
THRESHOLD_HEADER = "Threshold Speed"
REGISTRY_HEADERS = (ID_HEADER, CYCLIST_HEADER, THRESHOLD_HEADER)

# Zone labels.
RED_ZONE = "Red zone"
SAFE_ZONE = "Safe zone"

# Clean measure columns, in output order.
MEASURES = ("speed_km_per_h", "power_watts", "elevation_m")

# Key of a stored zoned reading.
STORE_KEY = ("device_id", "timestamp", "seq_no")

# A rider series: one registry row value.
RIDER_KEY = ("device_id", "cyclist", "threshold_speed")

# Progress notices.
MILESTONE_EVERY = 100
PUBLISH_NOTICE = "Total records added: {n}."
MILESTONE_NOTICE = "Zoned readings written so far: {n}"

# Registry load outcomes.
LOAD_COMMITTED = 200
LOAD_ROLLED_BACK = 500
