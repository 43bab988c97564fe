-- The standard ladder. Times and spans are in microseconds throughout these statements.
SELECT label, seconds * 1000000::BIGINT AS span
FROM (VALUES ('30s', 30), ('1m', 60), ('5m', 300), ('15m', 900), ('30m', 1800), ('1h', 3600)) AS rung(label, seconds)
