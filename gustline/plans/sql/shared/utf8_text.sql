-- `bytes` as text, with U+FFFD for each stray byte and for each character that breaks off.
coalesce(try(decode(bytes)), array_to_string(list_transform(
    regexp_extract_all(hex(bytes), '(?:C[2-F]|D.)[89AB].|E.(?:[89AB].){1,2}|F[0-4](?:[89AB].){1,3}|..'),
    lambda unit: coalesce(try(decode(unhex(unit))), chr(65533))), ''))
