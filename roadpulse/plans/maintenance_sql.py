"""The final state of the tables of :mod:`roadpulse.plans.maintenance`, computed at once in DuckDB's SQL."""

from roadpulse.plans.density_sql import LABELLED_READINGS
from roadpulse.plans.history_sql import LAGS_AND_AVERAGES, history_sql
from roadpulse.plans.ingest_sql import PARSED_LINES

MERGE_READING_FILES = f"""
WITH delivered AS (
    SELECT reading_id, date_time, junction, vehicles, file_name AS source_file
    FROM ({PARSED_LINES}) WHERE status = 'ok'
    QUALIFY reading_id IS NULL
         OR row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
)
FROM delivered UNION ALL SELECT *, NULL FROM readings ANTI JOIN delivered USING (reading_id)
"""

REFRESH_HISTORY_FEATURES = f"""
SELECT reading_id, date_time, junction, vehicles, density, {LAGS_AND_AVERAGES} FROM ({history_sql(LABELLED_READINGS)})
"""
