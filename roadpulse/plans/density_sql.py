"""The results of :mod:`roadpulse.plans.density`, stated in DuckDB's SQL over the input tables."""


def time_slot_sql(hour: str) -> str:
    return f"""CASE WHEN {hour} < 6 THEN 1 WHEN {hour} < 9 THEN 2 WHEN {hour} < 12 THEN 3 WHEN {hour} < 15 THEN 4
                    WHEN {hour} < 18 THEN 5 WHEN {hour} < 21 THEN 6 ELSE 7 END"""


def density_band_sql(density: str) -> str:
    return f"""CASE WHEN {density} < 0.6 THEN 'Low' WHEN {density} < 0.8 THEN 'Moderate'
                    WHEN {density} >= 0.8 THEN 'High' END"""


LABELLED_READINGS = f"""
SELECT *,
       hour(date_time)::INT AS hour,
       (isodow(date_time) - 1)::INT AS day_of_week,
       month(date_time)::INT AS month,
       CASE WHEN isodow(date_time) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       {time_slot_sql("hour(date_time)")} AS time_slot,
       CASE WHEN junction IS NOT NULL THEN max(vehicles) OVER (PARTITION BY junction) END AS peak_vehicles,
       vehicles / nullif(peak_vehicles, 0) AS density
FROM readings
"""

JUNCTION_SLOT_DENSITY = f"""
WITH slots AS (
    SELECT junction, time_slot, is_weekend, count(density) AS n, avg(density) AS mean_density,
           sum(vehicles) * sign(max(peak_vehicles)) AS numerator,
           count(density) * abs(max(peak_vehicles)::HUGEINT) AS denominator
    FROM ({LABELLED_READINGS}) WHERE junction IS NOT NULL GROUP BY ALL
)
SELECT junction, time_slot, is_weekend, n, mean_density,
       CASE WHEN n = 0 THEN NULL WHEN 5 * numerator < 3 * denominator THEN 'Low'
            WHEN 5 * numerator < 4 * denominator THEN 'Moderate' ELSE 'High' END AS band
FROM slots
"""

JUNCTION_PEAKS = "SELECT junction, max(vehicles) AS peak_vehicles FROM readings WHERE junction IS NOT NULL GROUP BY ALL"

JUNCTION_COUNT_SUMMARY = """
SELECT junction, count(vehicles) AS n, count(*) - count(vehicles) AS missing, avg(vehicles) AS mean_vehicles,
       stddev_samp(vehicles) AS std, min(vehicles) AS min_vehicles, quantile_cont(vehicles, 0.25) AS q25,
       quantile_cont(vehicles, 0.5) AS median, quantile_cont(vehicles, 0.75) AS q75, max(vehicles) AS max_vehicles
FROM readings WHERE junction IS NOT NULL GROUP BY junction
"""

READINGS_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY reading_id))::INT AS position, reading_id, junction, vehicles,
       peak_vehicles, density
FROM ({LABELLED_READINGS}) QUALIFY position <= 5
"""

DENSITY_SUMMARY = f"""
SELECT count(density) AS n, avg(density) AS mean_density, stddev_samp(density) AS std, min(density) AS min_density,
       quantile_cont(density, 0.25) AS q25, quantile_cont(density, 0.5) AS median,
       quantile_cont(density, 0.75) AS q75, max(density) AS max_density
FROM ({LABELLED_READINGS})
"""

DENSITY_HISTOGRAM = f"""
WITH densities AS (SELECT density FROM ({LABELLED_READINGS}) WHERE density IS NOT NULL),
extent AS (
    SELECT min(density) - 0.5 * (min(density) = max(density))::INT AS a,
           max(density) + 0.5 * (min(density) = max(density))::INT AS b
    FROM densities HAVING count(*) > 0
),
bins AS (
    SELECT bin::INT AS bin, a + bin * ((b - a) / 20) AS lo,
           CASE WHEN bin = 19 THEN b ELSE a + (bin + 1) * ((b - a) / 20) END AS hi
    FROM (SELECT *, unnest(range(20)) AS bin FROM extent)
)
SELECT bin, lo, hi, count(density) AS n
FROM bins LEFT JOIN densities ON density >= lo AND (density < hi OR bin = 19)
GROUP BY ALL
"""

DENSITY_CURVE = f"""
WITH densities AS (
    SELECT density, count(*) OVER () AS n, min(density) OVER () AS a, max(density) OVER () AS b,
           stddev_samp(density) OVER () * pow(n, -0.2) AS h
    FROM ({LABELLED_READINGS}) WHERE density IS NOT NULL
),
counted AS (SELECT density, n, a, b, h, count(*) AS copies FROM densities WHERE a < b GROUP BY ALL),
spread AS (SELECT *, a + point * (b - a) / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point FROM counted))
SELECT point, x, sum(copies * exp(-0.5 * pow((x - density) / h, 2)) / (n * h * sqrt(2 * pi()))) AS estimate,
       estimate * max(n * (b - a)) / 20 AS scaled
FROM spread GROUP BY point, x
"""


def _column_profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, name AS column_name, cid::INT AS position,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(type) END AS data_type,
           (SELECT count(*) FROM {table}) AS n_rows, non_missing,
           (SELECT count(*) FROM {table}) - non_missing AS missing
    FROM pragma_table_info('{table}')
    JOIN (
        UNPIVOT (
            SELECT count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR NOT isnan(TRY_CAST(COLUMNS(*) AS DOUBLE))
                              THEN COLUMNS(*) END)
            FROM {table}
        ) ON COLUMNS(*) INTO NAME name VALUE non_missing
    ) USING (name)
    """


TABLE_SCHEMA_INFO = "UNION ALL".join(
    map(_column_profile_sql, ("readings", "requests", "score_log"))
)
