"""DuckDB SQL equivalent of the CSV export line validation."""

from stayrisk.schema import STAY_SCHEMA

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

_BAD_INTEGER = " OR ".join(
    f"""fields[{index}] IS NOT NULL AND (NOT regexp_full_match(fields[{index}], '[+-]?[0-9]+')
        OR TRY_CAST(fields[{index}] AS {field.dataType.simpleString()}) IS NULL)"""
    for index, field in enumerate(STAY_SCHEMA, start=1)
    if field.dataType.simpleString() != "string"
)

VALIDATED_LINES = f"""(
SELECT *, CASE
    WHEN coalesce(raw_line, '') = '' OR starts_with(raw_line, 'encounter_id,') THEN 'skipped'
    WHEN NOT regexp_full_match(raw_line || ',', '(?:{_FIELD},)*') OR len(fields) <> 50 THEN 'bad_shape'
    WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_id'
    WHEN {_BAD_INTEGER} THEN 'bad_integer'
    ELSE 'valid' END AS status
FROM (
    SELECT *, [nullif(IF(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(raw_line || ',', '({_FIELD}),', 1)] AS fields
    FROM encounter_lines))"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, file_name, line_no, raw_line, status AS reason
FROM {VALIDATED_LINES} WHERE status NOT IN ('valid', 'skipped')
"""
