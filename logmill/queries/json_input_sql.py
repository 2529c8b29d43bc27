"""DuckDB reference SQL for the ``json_input`` queries.

SQL can't detect where the first JSON value in a string ends, so these queries parse the whole
string and fall back to its first line. Tests using a real JSON parser cover the other cases.
"""

from logmill.queries.record_sql import FIELDS, clean
from logmill.queries.snapshots_sql import merge_prefer_raw_sql

_FIELD_NAMES = FIELDS.split(", ")
_WHITESPACE = r"E' \t\r\n'"
_EXTRACTED_FIELDS = ", ".join(
    f"json_extract_string(record, '$.{name}') AS {name}" for name in _FIELD_NAMES
)


def _as_json(expr: str) -> str:
    return f"(CASE WHEN json_valid({expr}) THEN {expr} END)::JSON"


def _is_object(expr: str) -> str:
    return f"(json_type({expr}) = 'OBJECT') IS TRUE"


def _is_object_array(expr: str) -> str:
    non_objects = (
        f"[item FOR item IN json_extract({expr}, '$[*]') IF NOT {_is_object('item')}]"
    )
    return f"json_type({expr}) = 'ARRAY' AND len({non_objects}) = 0"


LINE_RECORDS = f"""(
SELECT *, {_EXTRACTED_FIELDS} FROM (
    SELECT *, CASE WHEN {_is_object("parsed")} THEN parsed END AS record
    FROM (SELECT line_id, received_at, {_as_json("payload")} AS parsed FROM log_lines)))"""

FILE_RECORDS = f"""
WITH first_values AS (
    SELECT file_id, snapshot, split_part(ltrim(content, {_WHITESPACE}), chr(10), 1) AS first_line,
        coalesce({_as_json("content")}, {_as_json("first_line")}) AS value
    FROM log_files WHERE trim(content, {_WHITESPACE}) <> ''),
records AS (
    SELECT file_id, snapshot, unnest(CASE
        WHEN {_is_object_array("value")} THEN json_extract(value, '$[*]')
        WHEN {_is_object("value")} THEN [value] ELSE [NULL] END) AS record
    FROM first_values)
SELECT file_id, snapshot, {_EXTRACTED_FIELDS} FROM records
"""

FOLDER_RECORDS = (
    f"SELECT {FIELDS}, nullif(snapshot, '') AS snapshot FROM ({FILE_RECORDS})"
)

MERGED_FILE_SNAPSHOTS = f"""
WITH records AS ({FILE_RECORDS}),
    raw_records AS (FROM records WHERE snapshot = 'raw'),
    modified_records AS (FROM records WHERE snapshot = 'modified')
{merge_prefer_raw_sql("raw_records", "modified_records")}
"""

CLEAN_LINES = f"SELECT * FROM {clean(LINE_RECORDS)}"

_LINE_FIELDS = f"""(
SELECT line_id, received_at, entry.key AS field, entry.type AS kind, entry.value
FROM {LINE_RECORDS}, json_each(record) AS entry)"""

INFERRED_FIELDS = f"""
WITH typed AS (
    SELECT field, CASE
        WHEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(value AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN kind IN ('UBIGINT', 'DOUBLE') THEN 'double' WHEN kind = 'OBJECT' THEN 'struct'
        WHEN kind = 'VARCHAR' THEN 'string' WHEN kind <> 'NULL' THEN lower(kind) END AS type
    FROM {_LINE_FIELDS})
SELECT field, CASE WHEN count(DISTINCT type) = 1 THEN min(type)
        WHEN bool_and(type IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS field_type,
    count(type) AS filled_rows
FROM typed GROUP BY field
"""

SCHEMA_DRIFT = f"""
WITH lines AS {LINE_RECORDS}, fields AS {_LINE_FIELDS},
problems AS (
    SELECT received_at, '' AS field, 'malformed' AS problem FROM lines WHERE record IS NULL
    UNION ALL SELECT received_at, name, 'missing' FROM lines, unnest({_FIELD_NAMES}) AS names(name)
        WHERE NOT list_contains(json_keys(record), name)
    UNION ALL SELECT received_at, field, 'not_string' FROM fields
        WHERE list_contains({_FIELD_NAMES}, field) AND kind NOT IN ('VARCHAR', 'NULL')
    UNION ALL SELECT received_at, field, 'unexpected' FROM fields
        WHERE NOT list_contains({_FIELD_NAMES}, field))
SELECT *, line_count / (SELECT count(*) FROM log_lines WHERE received_at::DATE = date) AS line_share
FROM (SELECT received_at::DATE AS date, field, problem, count(*) AS line_count
    FROM problems GROUP BY ALL)
"""

FILE_AUDIT = f"""
WITH parsed AS (
    SELECT *, {_as_json("content")} AS whole,
        [line FOR line IN string_split(content, chr(10)) IF trim(line, {_WHITESPACE}) <> ''] AS lines
    FROM log_files)
SELECT file_id, snapshot,
    CASE WHEN len(lines) = 0 THEN 'blank' WHEN {_is_object_array("whole")} THEN 'array'
        WHEN {_is_object("whole")} THEN 'object'
        WHEN list_bool_and([{_is_object(_as_json("line"))} FOR line IN lines]) THEN 'lines'
        ELSE 'broken' END AS shape,
    CASE shape WHEN 'array' THEN json_array_length(whole)::BIGINT WHEN 'object' THEN 1
        WHEN 'broken' THEN NULL ELSE len(lines) END AS records,
    CASE shape WHEN 'lines' THEN records - 1 WHEN 'broken' THEN NULL ELSE 0 END AS unread_records,
    nullif(min(file_id) OVER (PARTITION BY snapshot, content), file_id) AS copy_of
FROM parsed
"""
