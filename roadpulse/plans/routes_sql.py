"""The results of :mod:`roadpulse.plans.routes`, stated in DuckDB's SQL over the input tables."""

_DURATIONS = """
SELECT response_id, request_id, fetched_at,
       CASE WHEN json_type(found) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN found::DOUBLE END AS duration
FROM (SELECT *, json_extract(CASE WHEN json_valid(response) THEN response END,
                             '$.features[0].properties.segments[0].duration') AS found
      FROM route_responses)
"""

REQUEST_DELAYS = f"""
SELECT request_id, junction_code, coalesce(n_responses, 0) AS n_responses, duration,
       coalesce(duration, 17) AS delay, duration IS NULL AS is_fallback
FROM requests LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n_responses FROM ({_DURATIONS})
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
) USING (request_id)
"""

ROUTE_DURATIONS = f"""
SELECT response_id, request_id, coalesce(duration, 17) AS duration, duration IS NULL AS is_fallback FROM ({_DURATIONS})
"""

REQUEST_ROUTE_ENDPOINTS = """
SELECT request_id, unnest([1, 2]) AS point, known.junction_code IS NOT NULL AS is_known,
       CASE WHEN len(coords) = 2 AND list_count(coords) = 2 THEN coords[2] END AS x,
       CASE WHEN len(coords) = 2 AND list_count(coords) = 2 THEN coords[1] END AS y
FROM requests LEFT JOIN junction_locations AS known ON requests.junction_code = known.junction_code
"""

REQUEST_MAP_MARKERS = f"""
SELECT request_id, junction_code, coords[1] AS lat, coords[2] AS lon, delay, is_fallback,
       'Traffic at ' || junction_code || chr(10) || 'Delay: ' || delay::VARCHAR::DECIMAL(38, 1) || ' min' AS caption
FROM ({REQUEST_DELAYS}) JOIN junction_locations USING (junction_code)
"""

JUNCTION_DELAY_SUMMARY = f"""
SELECT junction_code, coords[1] AS lat, coords[2] AS lon, count(request_id) AS n_requests,
       count(request_id) - count(duration) AS n_fallbacks, avg(duration) AS mean_delay,
       median(duration) AS median_delay, max(duration) AS max_delay
FROM junction_locations LEFT JOIN ({REQUEST_DELAYS}) USING (junction_code)
GROUP BY junction_code, coords
"""
