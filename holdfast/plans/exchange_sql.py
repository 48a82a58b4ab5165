"""Reference SQL for the CSV queries."""

from holdfast.plans.shared_sql import RECORD_COLUMNS, decimal_in, integer_in
from holdfast.schema import EXTRACT_SCHEMA

_PARSERS = {
    "senior_citizen": integer_in,
    "tenure": integer_in,
    "monthly_charges": decimal_in,
    "total_charges": decimal_in,
}
_FIELDS = {
    name: f"fields[{position}]" for position, name in enumerate(RECORD_COLUMNS, 1)
}
_TRIMMED_FIELDS = {name: f"trim({_FIELDS[name]}, ' ')" for name in _PARSERS}
_PARSED_VALUES = {
    name: (
        _PARSERS[name](_TRIMMED_FIELDS[name])
        if name in _PARSERS
        else f"nullif({field}, '')"
    )
    for name, field in _FIELDS.items()
}
_HAS_INVALID_NUMBER = " OR ".join(
    f"(coalesce({field}, '') <> '' AND {name} IS NULL)"
    for name, field in _TRIMMED_FIELDS.items()
)

_SPLIT_FILES_CTE = r"""files AS (
    SELECT file_path, regexp_matches(file_path, '(^|/)[_.][^/]*$') AS is_hidden,
           [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF trim(line, ' ') <> '']
               AS lines
    FROM landing_files),
split AS (
    SELECT file_path,
           [regexp_replace(field, '^"(.*)"$', '\1')
            FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM (SELECT file_path, unnest(lines[2:]) AS line FROM files WHERE NOT is_hidden))"""

PARSED_RECORDS_SQL = f"""
WITH {_SPLIT_FILES_CTE}
SELECT file_path, {", ".join(f"{value} AS {name}" for name, value in _PARSED_VALUES.items())},
       len(fields) <> 20 OR {_HAS_INVALID_NUMBER} AS malformed
FROM split
"""

FILE_AUDIT_SQL = f"""
WITH {_SPLIT_FILES_CTE},
counts AS (
    SELECT file_path, count(*) AS n, count(*) FILTER (malformed) AS n_bad
    FROM ({PARSED_RECORDS_SQL}) GROUP BY file_path)
SELECT file_path,
       CASE WHEN is_hidden THEN 'ignored'
            WHEN len(lines) = 0 THEN 'empty'
            WHEN lines[1] <> '{",".join(RECORD_COLUMNS)}' THEN 'bad_header'
            WHEN n_bad > 0 THEN 'bad_lines' ELSE 'ok' END AS file_status,
       coalesce(n, 0) AS n_records, coalesce(n_bad, 0) AS n_malformed
FROM files LEFT JOIN counts USING (file_path)
"""

INFERRED_TYPES_SQL = f"""
WITH {_SPLIT_FILES_CTE},
cells AS (
    SELECT file_path, unnest({list(RECORD_COLUMNS)}) AS column_name, unnest(fields[:20]) AS cell
    FROM split),
per_file AS (
    SELECT column_name,
           CASE count(nullif(cell, ''))
               WHEN 0 THEN 'string'
               WHEN count({integer_in("cell")}) THEN 'int'
               WHEN count({decimal_in("cell")}) THEN 'double' ELSE 'string' END AS inferred_type
    FROM cells GROUP BY file_path, column_name)
SELECT column_name, inferred_type, count(*) AS n_files FROM per_file GROUP BY ALL
"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({field.name}, '') AS {field.name}"
    for field in EXTRACT_SCHEMA
    if field.dataType.simpleString() == "string"
)

EXTRACT_ROUND_TRIP_SQL = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM subscribers"
