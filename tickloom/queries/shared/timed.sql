-- Reads "spelled", and adds the instant that its ISO-8601 time_text names.
SELECT * EXCLUDE (part),
    epoch_us(try_cast(
        format('{}-{}-{} {}:{}:{:0>2}.{:0<6}{}', part.y, part.m, part.d, part.h, part.i, part.s, part.f, if(part.z = '', 'Z', part.z))
        AS TIMESTAMPTZ)) AS us
FROM (
    SELECT *, regexp_extract(
        time_text,
        '^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?$',
        ['y', 'm', 'd', 'h', 'i', 's', 'f', 'z']) AS part
    FROM spelled)
