SELECT partition_id, msg_offset, deviceId, enqueued_at, device_latency_ms, ingest_latency_ms FROM $kafka
