-- The reading in the JSON value `doc`, as a struct.
{
    'timestamp': CASE
        WHEN regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(doc ->> 'timestamp', '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END,
    'deviceId': doc ->> 'deviceId',
    'temperature': CASE WHEN json_type(doc, 'temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> 'temperature')::DOUBLE END,
    'humidity': CASE WHEN json_type(doc, 'humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> 'humidity')::DOUBLE END,
    'windspeed': CASE WHEN json_type(doc, 'windspeed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> 'windspeed')::DOUBLE END,
    'winddirection': doc ->> 'winddirection',
    'rpm': CASE WHEN json_type(doc, 'rpm') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> 'rpm')::DOUBLE END,
    'angle': CASE WHEN json_type(doc, 'angle') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> 'angle')::DOUBLE END
}
