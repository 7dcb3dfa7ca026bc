"""DataFrame to DataFrame transforms of the telemetry workload."""
