"""The results of :mod:`roadpulse.plans.ingest`, stated in DuckDB's SQL over the input tables."""

from roadpulse.plans.features_sql import feature_stage_ctes
from roadpulse.plans.history_sql import LAGS_AND_AVERAGES

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'
_QUOTED_NAME_PATTERN = '^"((?:[^"]|"")*)"?$'

_SPLIT_LINES = rf"""
WITH files AS (
    SELECT file_name, received_at, regexp_replace(content, '^\x{{FEFF}}', '') AS text,
           string_split_regex(text, '\r?\n') AS lines
    FROM reading_files WHERE text <> ''
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN
                  [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                   FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM (SELECT file_name, received_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
),
headers AS (
    SELECT file_name,
           [CASE WHEN regexp_full_match(name, '{_QUOTED_NAME_PATTERN}')
                 THEN replace(regexp_extract(name, '{_QUOTED_NAME_PATTERN}', 1), '""', '"') ELSE name END
            FOR name IN regexp_extract_all(',' || lines[1], ',((?:"(?:[^"]|"")*)?[^,]*)', 1)] AS header
    FROM files
)
FROM split JOIN headers USING (file_name)
"""


def _null_if_missing_sql(expr: str) -> str:
    return f"nullif(nullif({expr}, ''), 'NaN')"


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def _parse_timestamp_sql(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


PARSED_LINES = f"""
WITH texts AS (
    SELECT *, {_null_if_missing_sql("fields[list_position(header, 'ID')]")} AS i,
           {_null_if_missing_sql("fields[list_position(header, 'DateTime')]")} AS t,
           {_null_if_missing_sql("fields[list_position(header, 'Junction')]")} AS j,
           {_null_if_missing_sql("fields[list_position(header, 'Vehicles')]")} AS v
    FROM ({_SPLIT_LINES}) WHERE line_no > 1 AND line <> ''
)
SELECT file_name, received_at, line_no,
       CASE WHEN list_has_all(header, ['DateTime', 'Junction', 'Vehicles']) IS NOT TRUE THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
            WHEN t IS NOT NULL AND {_parse_timestamp_sql("t")} IS NULL THEN 'bad_time'
            WHEN list_count([i, j, v]) > list_count([{_parse_integer_sql("i")}, {_parse_integer_sql("j")}, {_parse_integer_sql("v")}])
                 THEN 'bad_number'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN {_parse_integer_sql("i")} END AS reading_id,
       CASE WHEN status = 'ok' THEN {_parse_timestamp_sql("t")} END AS date_time,
       CASE WHEN status = 'ok' THEN {_parse_integer_sql("j")} END AS junction,
       CASE WHEN status = 'ok' THEN {_parse_integer_sql("v")} END AS vehicles
FROM texts
"""

INGEST_READING_FILES = f"SELECT * EXCLUDE (received_at) FROM ({PARSED_LINES})"

CSV_TO_SERVING_FEATURES = f"""
WITH readings AS (FROM ({PARSED_LINES}) WHERE status = 'ok'), {feature_stage_ctes("file_name, line_no")}
SELECT file_name, line_no, junction, vehicles, hour, is_weekend, time_slot, {LAGS_AND_AVERAGES},
       vehicles_timeslot, density
FROM scaled
"""

INFER_FILE_SCHEMAS = f"""
WITH cells AS (
    SELECT file_name, line_no, (generate_subscripts(header, 1) - 1)::INT AS position,
           unnest(header) AS column_name, unnest(fields) AS field
    FROM ({_SPLIT_LINES}) WHERE line_no = 1 OR (len(fields) = len(header) AND line <> '')
),
counted AS (
    SELECT file_name, position, column_name, count(text) AS non_missing, count(*) - 1 - count(text) AS missing,
           count({_parse_timestamp_sql("text")}) AS times, count({_parse_integer_sql("text")}) AS integers,
           count(*) FILTER (regexp_full_match(text, '-?[0-9]+[.][0-9]+')) AS decimals
    FROM (SELECT *, CASE WHEN line_no > 1 THEN {_null_if_missing_sql("field")} END AS text FROM cells)
    GROUP BY file_name, position, column_name
)
SELECT file_name, position, column_name,
       CASE WHEN non_missing + missing = 0 THEN 'string'
            WHEN column_name = 'DateTime' THEN CASE WHEN times = non_missing THEN 'timestamp' ELSE 'string' END
            WHEN missing = 0 AND integers = non_missing THEN 'integer'
            WHEN integers + decimals = non_missing THEN 'float' ELSE 'string' END AS inferred_type,
       non_missing, missing
FROM counted
"""
