-- The bytes `payload` as JSON, or null.
try_cast(decode(payload, 'replace') AS JSON)
