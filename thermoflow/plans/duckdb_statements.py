"""DuckDB statements stating what several jobs return, used to test them.

Each constant is one SQL statement over the tables registered as views under
their own names.  The statements are written independently of the Spark code
(DuckDB dialect, 1-based lists, brute-force nearest place) so that a
comparison catches mistakes in either.
"""


def _measure(x: str) -> str:
    """SQL reading text `x` as a measure: decimal or special value, else NULL."""
    bare = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_matches({x}, '(?i)^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)(e[+-]?[0-9]+)?\\s*$') "
            f"THEN TRY_CAST({bare} AS DOUBLE) "
            f"WHEN regexp_matches({x}, '(?i)^\\s*[+-]?nan\\s*$') THEN 'nan'::DOUBLE "
            f"WHEN regexp_matches({x}, '(?i)^\\s*\\+?inf(inity)?\\s*$') THEN 'inf'::DOUBLE "
            f"WHEN regexp_matches({x}, '(?i)^\\s*-inf(inity)?\\s*$') THEN '-inf'::DOUBLE END)")


def _truncated(v: str) -> str:
    return (f"(CASE WHEN isfinite({v}) AND {v} >= -9223372036854775808.0 AND {v} < 9223372036854775808.0 "
            f"THEN CAST(trunc({v}) AS BIGINT) END)")


_DATE_RE = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def _lenient_date(x: str) -> str:
    m, d, y = (f"CAST(regexp_extract({x}, '{_DATE_RE}', {i}) AS INTEGER)" for i in (1, 2, 3))
    return (f"(CASE WHEN regexp_matches({x}, '{_DATE_RE}([^0-9]|$)') AND {y} >= 1 "
            f"THEN CAST(make_date({y}, 1, 1) + to_months({m} - 1) + to_days({d} - 1) AS DATE) END)")


def _strict_date(x: str) -> str:
    m, d = (f"CAST(regexp_extract({x}, '{_DATE_RE}$', {i}) AS INTEGER)" for i in (1, 2))
    rolled = _lenient_date(x)
    return (f"(CASE WHEN regexp_matches({x}, '{_DATE_RE}$') AND month({rolled}) = {m} "
            f"AND day({rolled}) = {d} THEN {rolled} END)")


def _fields(line: str) -> str:
    return (f"(CASE WHEN regexp_matches({line}, '^,+$') THEN []::VARCHAR[] "
            f"ELSE string_split(regexp_replace({line}, ',+$', ''), ',') END)")


def _haversine(lat1, lon1, lat2, lon2) -> str:
    return (f"round(2 * 6371.0088 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))), 6)")


# Fields and typed values of every history line, with the parse outcome.
_PARSED_HISTORY = f"""
f AS (SELECT line_no, line, {_fields('line')} AS fields FROM history_lines),
v AS (SELECT line_no, line, len(fields) AS n, fields[3] AS icdid,
             {_lenient_date('fields[1]')} AS rundate,
             {_truncated(_measure('fields[8]'))} AS runtime,
             {_measure('fields[7]')} AS current_used, {_measure('fields[15]')} AS deltat,
             {_measure('fields[17]')} AS kw_dt_seer_by_dd_sqft,
             {_measure('fields[4]')} AS lat, {_measure('fields[5]')} AS lon
      FROM f),
p AS (SELECT *, CASE WHEN n < 17 THEN 'short_record'
                     WHEN runtime IS NULL OR current_used IS NULL OR deltat IS NULL
                          OR kw_dt_seer_by_dd_sqft IS NULL OR lat IS NULL OR lon IS NULL THEN 'bad_number'
                END AS reason
      FROM v)"""

SPLIT_FIELDS_SQL = f"SELECT line_no, {_fields('line')} AS fields FROM history_lines"

FIELD_COUNT_GUARD_SQL = f"""
SELECT line_no, CAST(len({_fields('line')}) AS INTEGER) AS n_fields, len({_fields('line')}) >= 17 AS accepted
FROM history_lines"""

FIELD_COUNT_PROFILE_SQL = f"""
SELECT CAST(len({_fields('line')}) AS INTEGER) AS n_fields, count(*) AS n_lines FROM history_lines GROUP BY 1"""

LENIENT_DATES_SQL = f"""
WITH d AS (SELECT line_no, {_fields('line')}[1] AS date_text FROM history_lines)
SELECT line_no, date_text, {_lenient_date('date_text')} AS rundate FROM d"""

STRICT_DATES_SQL = f"""
WITH d AS (SELECT line_no, {_fields('line')}[1] AS date_text FROM history_lines)
SELECT line_no, date_text, {_strict_date('date_text')} AS rundate FROM d"""

FORMATTED_DATES_SQL = f"""
WITH d AS (SELECT line_no, {_lenient_date(_fields('line') + '[1]')} AS rundate FROM history_lines)
SELECT line_no, rundate, strftime(rundate, '%m/%d/%Y') AS formatted FROM d WHERE rundate IS NOT NULL"""

DATE_PARTS_SQL = f"""
WITH d AS (SELECT line_no, {_lenient_date(_fields('line') + '[1]')} AS rundate FROM history_lines)
SELECT line_no, CAST(year(rundate) AS INTEGER) AS year, CAST(month(rundate) AS INTEGER) AS month,
       CAST(day(rundate) AS INTEGER) AS day, rundate AS rebuilt
FROM d WHERE rundate IS NOT NULL"""

CURRENT_USED_VALUES_SQL = f"""
WITH f AS (SELECT line_no, {_fields('line')} AS fields FROM history_lines)
SELECT line_no, fields[7] AS text, {_measure('fields[7]')} AS value FROM f WHERE len(fields) >= 7"""

RUNTIME_VALUES_SQL = f"""
WITH f AS (SELECT line_no, {_fields('line')} AS fields FROM history_lines)
SELECT line_no, fields[8] AS text, {_truncated(_measure('fields[8]'))} AS runtime FROM f WHERE len(fields) >= 8"""

ENUMERATED_FIELDS_SQL = f"""
WITH f AS (SELECT line_no, {_fields('line')} AS fields FROM history_lines)
SELECT line_no, CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS pos, unnest(fields) AS field
FROM f WHERE len(fields) >= 17"""

PARSED_READINGS_SQL = f"""
WITH {_PARSED_HISTORY}
SELECT line_no, rundate, icdid, runtime, current_used, deltat, kw_dt_seer_by_dd_sqft, lat, lon
FROM p WHERE reason IS NULL"""

READING_REJECTS_SQL = f"""
WITH {_PARSED_HISTORY}
SELECT line_no, line, reason FROM p WHERE reason IS NOT NULL"""

LINE_OUTCOME_COUNTS_SQL = f"""
WITH {_PARSED_HISTORY},
o AS (SELECT * FROM (VALUES ('accepted'), ('short_record'), ('bad_number')) t(outcome))
SELECT o.outcome, CAST(count(p.line_no) AS BIGINT) AS n_lines
FROM o LEFT JOIN p ON coalesce(p.reason, 'accepted') = o.outcome GROUP BY o.outcome"""

# Every place in range of every distinct accepted coordinate, brute force.
_CANDIDATES = f"""
pts AS (SELECT DISTINCT lat, lon FROM p WHERE reason IS NULL AND isfinite(lat) AND isfinite(lon)),
c AS (SELECT pts.lat, pts.lon, pl.place_id, pl.formatted_address,
             {_haversine('pts.lat', 'pts.lon', 'pl.lat', 'pl.lon')} AS distance_km
      FROM pts, places pl),
r AS (SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, place_id) AS rank
      FROM c WHERE distance_km <= 25)"""

GEOCODE_CANDIDATES_SQL = f"""
WITH {_PARSED_HISTORY}, {_CANDIDATES}
SELECT lat, lon, CAST(rank AS INTEGER) AS rank, place_id, formatted_address, distance_km FROM r"""

NEAREST_PLACES_SQL = f"""
WITH {_PARSED_HISTORY}, {_CANDIDATES}
SELECT p.line_no, p.lat, p.lon, r.place_id, r.formatted_address AS state
FROM p LEFT JOIN r ON p.lat = r.lat AND p.lon = r.lon AND r.rank = 1
WHERE p.reason IS NULL"""

# Topic records parsed the same way, with the key check of the ingest.
_PARSED_TOPIC = f"""
rec AS (SELECT DISTINCT partition, "offset", value FROM topic_messages WHERE topic = 'hvac-raw'),
f AS (SELECT partition, "offset", value, {_fields("coalesce(value, '')")} AS fields FROM rec),
v AS (SELECT partition, "offset", value, len(fields) AS n, fields[3] AS icdid,
             {_lenient_date('fields[1]')} AS rundate,
             {_truncated(_measure('fields[8]'))} AS runtime,
             {_measure('fields[7]')} AS current_used, {_measure('fields[15]')} AS deltat,
             {_measure('fields[17]')} AS kw_dt_seer_by_dd_sqft,
             {_measure('fields[4]')} AS lat, {_measure('fields[5]')} AS lon
      FROM f),
p AS (SELECT *, CASE WHEN n < 17 THEN 'short_record'
                     WHEN runtime IS NULL OR current_used IS NULL OR deltat IS NULL
                          OR kw_dt_seer_by_dd_sqft IS NULL OR lat IS NULL OR lon IS NULL THEN 'bad_number'
                     WHEN icdid = '' OR rundate IS NULL THEN 'missing_key'
                END AS reason
      FROM v),
newest AS (SELECT * FROM p WHERE reason IS NULL
           QUALIFY row_number() OVER (PARTITION BY icdid, rundate ORDER BY partition DESC, "offset" DESC) = 1)"""

INGEST_OUTCOME_COUNTS_SQL = f"""
WITH {_PARSED_TOPIC},
o AS (SELECT * FROM (VALUES ('accepted'), ('short_record'), ('bad_number'), ('missing_key')) t(outcome))
SELECT o.outcome, CAST(count(p."offset") AS BIGINT) AS n_records
FROM o LEFT JOIN p ON coalesce(p.reason, 'accepted') = o.outcome GROUP BY o.outcome"""

REJECTS_BY_DAY_SQL = f"""
WITH {_PARSED_TOPIC}
SELECT {_fields("coalesce(value, '')")}[1] AS day_text, reason, count(*) AS n_records
FROM p WHERE reason IS NOT NULL GROUP BY 1, 2"""

_LOCATED_NEWEST = f"""
located AS (
  SELECT n.*, (SELECT pl.formatted_address FROM places pl
               WHERE isfinite(n.lat) AND isfinite(n.lon)
                 AND {_haversine('n.lat', 'n.lon', 'pl.lat', 'pl.lon')} <= 25
               ORDER BY {_haversine('n.lat', 'n.lon', 'pl.lat', 'pl.lon')}, pl.place_id LIMIT 1) AS state
  FROM newest n)"""

LATEST_READINGS_SQL = f"""
WITH {_PARSED_TOPIC}, {_LOCATED_NEWEST}
SELECT icdid, rundate, runtime, current_used, deltat, kw_dt_seer_by_dd_sqft, state,
       partition AS src_partition, "offset" AS src_offset
FROM located"""


def _merged(state: str) -> str:
    return f"""
batch AS (SELECT icdid, rundate, runtime, current_used, deltat, kw_dt_seer_by_dd_sqft, {state} AS state,
                 partition AS src_partition, "offset" AS src_offset, 1 AS from_batch FROM located),
both_rows AS (SELECT *, 0 AS from_batch FROM stored_readings UNION ALL SELECT * FROM batch)
SELECT icdid, rundate, runtime, current_used, deltat, kw_dt_seer_by_dd_sqft, state, src_partition, src_offset
FROM both_rows
QUALIFY row_number() OVER (PARTITION BY icdid, rundate
                           ORDER BY src_partition DESC, src_offset DESC, from_batch DESC) = 1"""


INGESTED_TABLE_SQL = f"WITH {_PARSED_TOPIC}, {_LOCATED_NEWEST}, {_merged('state')}"

UPSERTED_TABLE_SQL = f"WITH {_PARSED_TOPIC}, located AS (SELECT * FROM newest), {_merged('CAST(NULL AS VARCHAR)')}"

BACKFILLED_TABLE_SQL = f"""
WITH {_PARSED_HISTORY},
k AS (SELECT *, CASE WHEN reason IS NULL AND (icdid = '' OR rundate IS NULL) THEN 'missing_key' ELSE reason END AS r2
      FROM p),
newest AS (SELECT * FROM k WHERE r2 IS NULL
           QUALIFY row_number() OVER (PARTITION BY icdid, rundate ORDER BY line_no DESC) = 1),
{_LOCATED_NEWEST}
SELECT icdid, rundate, runtime, current_used, deltat, kw_dt_seer_by_dd_sqft, state, line_no FROM located"""

MESSAGE_PAYLOAD_SQL = "SELECT value AS line, partition, \"offset\" FROM topic_messages WHERE topic = 'hvac-raw'"

DISTINCT_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp FROM topic_messages"""

RECORD_EPOCHS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_messages),
e AS (SELECT *, CAST(floor(epoch_us(timestamp) / 1000) AS BIGINT) AS epoch_ms,
             CAST(floor(epoch_us(timestamp) / 1000000) AS BIGINT) AS epoch_s FROM r)
SELECT topic, partition, "offset", epoch_ms, epoch_s,
       make_timestamp(epoch_ms * 1000) AS ts_from_ms, make_timestamp(epoch_s * 1000000) AS ts_from_s
FROM e"""

# Typed readings of every delivery of a telemetry record, without the key check.
STREAM_READINGS_SQL = f"""
WITH rec AS (SELECT partition, "offset", value FROM topic_messages WHERE topic = 'hvac-raw'),
f AS (SELECT partition, "offset", {_fields("coalesce(value, '')")} AS fields FROM rec),
v AS (SELECT partition, "offset", len(fields) AS n, {_lenient_date('fields[1]')} AS rundate, fields[3] AS icdid,
             {_truncated(_measure('fields[8]'))} AS runtime,
             {_measure('fields[7]')} AS current_used, {_measure('fields[15]')} AS deltat,
             {_measure('fields[17]')} AS kw_dt_seer_by_dd_sqft,
             {_measure('fields[4]')} AS lat, {_measure('fields[5]')} AS lon
      FROM f)
SELECT partition, "offset", rundate, icdid, runtime, current_used, deltat, kw_dt_seer_by_dd_sqft, lat, lon
FROM v WHERE n >= 17 AND runtime IS NOT NULL AND current_used IS NOT NULL AND deltat IS NOT NULL
  AND kw_dt_seer_by_dd_sqft IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"""

TOPIC_SOURCE_SQL = """
SELECT key, value, topic, partition, "offset", timestamp FROM topic_messages WHERE topic = 'hvac-raw'"""

DEVICE_READINGS_SQL = "SELECT * FROM stored_readings WHERE icdid = '0000000042'"

STORED_READINGS_SQL = "SELECT * FROM stored_readings"

_SELECTED_FILES = r"""
s AS (SELECT * FROM device_file_lines
      WHERE regexp_matches(path, '^/landing/split/2014-05-01/[^/]+/part[^/]*\.csv$'))"""

PART_FILE_SIZES_SQL = f"""
WITH {_SELECTED_FILES}
SELECT path, regexp_extract(path, '^/landing/split/2014-05-01/([^/]+)/', 1) AS device_dir,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS length
FROM s GROUP BY path"""

PART_FILE_LINES_SQL = f"WITH {_SELECTED_FILES} SELECT path, line_no, line FROM s"

TOPIC_PUBLISH_SQL = "SELECT CAST(NULL AS VARCHAR) AS key, line AS value FROM history_lines"

TOPIC_PUBLISH_KEYED_SQL = f"SELECT {_fields('line')}[3] AS key, line AS value FROM history_lines"

REPLAYED_MESSAGES_SQL = f"""
WITH {_SELECTED_FILES}
SELECT regexp_replace(regexp_extract(path, '^/landing/split/2014-05-01/([^/]+)/', 1), '^device=', '') AS key,
       line AS value
FROM s"""

# Day by day: every device's days from its first reading to the last date, less those it has readings for.
DEVICE_OUTAGES_SQL = """
WITH r AS (SELECT DISTINCT icdid, rundate, state FROM stored_readings WHERE rundate <= DATE '2014-08-31'),
days AS (SELECT icdid, CAST(unnest(generate_series(min(rundate), DATE '2014-08-31', INTERVAL 1 DAY)) AS DATE) AS day
         FROM r GROUP BY icdid),
missing AS (SELECT d.icdid, d.day, row_number() OVER (PARTITION BY d.icdid ORDER BY d.day) AS n
            FROM days d ANTI JOIN r ON r.icdid = d.icdid AND r.rundate = d.day),
runs AS (SELECT icdid, min(day) AS first_missing, max(day) AS last_missing, CAST(count(*) AS INTEGER) AS n_days
         FROM missing GROUP BY icdid, day - CAST(n AS INTEGER))
SELECT runs.*, last_missing = DATE '2014-08-31' AS ongoing, r.state
FROM runs JOIN r ON r.icdid = runs.icdid AND r.rundate = first_missing - 1"""

RECONCILED_TABLE_SQL = f"""
WITH expected AS ({BACKFILLED_TABLE_SQL}),
j AS (SELECT coalesce(e.icdid, s.icdid) AS icdid, coalesce(e.rundate, s.rundate) AS rundate,
             e.icdid IS NULL AS surplus, s.icdid IS NULL AS missing,
             list_filter([CASE WHEN e.runtime IS DISTINCT FROM s.runtime THEN 'runtime' END,
                          CASE WHEN e.current_used IS DISTINCT FROM s.current_used THEN 'current_used' END,
                          CASE WHEN e.deltat IS DISTINCT FROM s.deltat THEN 'deltat' END,
                          CASE WHEN e.kw_dt_seer_by_dd_sqft IS DISTINCT FROM s.kw_dt_seer_by_dd_sqft
                               THEN 'kw_dt_seer_by_dd_sqft' END,
                          CASE WHEN e.state IS DISTINCT FROM s.state THEN 'state' END], lambda x: x IS NOT NULL) AS changed
      FROM expected e FULL JOIN stored_readings s ON e.icdid = s.icdid AND e.rundate = s.rundate)
SELECT icdid, rundate, CASE WHEN surplus THEN 'surplus' WHEN missing THEN 'missing' ELSE 'different' END AS status,
       CASE WHEN surplus OR missing THEN []::VARCHAR[] ELSE changed END AS differing
FROM j WHERE surplus OR missing OR len(changed) > 0"""

REGION_DAY_USAGE_SQL = f"""
WITH {_PARSED_TOPIC},
located AS (
  SELECT n.*, (SELECT pl.region FROM places pl
               WHERE isfinite(n.lat) AND isfinite(n.lon)
                 AND {_haversine('n.lat', 'n.lon', 'pl.lat', 'pl.lon')} <= 25
               ORDER BY {_haversine('n.lat', 'n.lon', 'pl.lat', 'pl.lon')}, pl.place_id LIMIT 1) AS region
  FROM newest n)
SELECT region, rundate, count(*) AS n_devices, CAST(sum(runtime) AS DECIMAL(38, 0)) AS total_runtime,
       median(current_used) FILTER (isfinite(current_used)) AS median_current_used,
       median(kw_dt_seer_by_dd_sqft) FILTER (isfinite(kw_dt_seer_by_dd_sqft)) AS median_kw_index
FROM located GROUP BY region, rundate"""

# The table after every batch day, built anew from all rows up to that day.
KEYED_TABLE_VERSIONS_SQL = f"""
WITH {_PARSED_TOPIC},
incoming AS (SELECT DISTINCT p.icdid, p.rundate, p.partition AS part, p."offset" AS pos, CAST(m.timestamp AS DATE) AS day
             FROM p JOIN topic_messages m ON m.topic = 'hvac-raw' AND m.partition = p.partition AND m."offset" = p."offset"
             WHERE p.reason IS NULL),
versions AS (SELECT day, row_number() OVER (ORDER BY day) AS version FROM (SELECT DISTINCT day FROM incoming)
             UNION ALL SELECT NULL, 0),
all_rows AS (SELECT icdid, rundate, src_partition AS part, src_offset AS pos, 0 AS version FROM stored_readings
             UNION ALL SELECT icdid, rundate, part, pos, version FROM incoming JOIN versions USING (day)),
tables AS (SELECT v.version, v.day, r.icdid, r.rundate, r.version AS written
           FROM versions v JOIN all_rows r ON r.version <= v.version
           QUALIFY row_number() OVER (PARTITION BY v.version, r.icdid, r.rundate
                                      ORDER BY r.part DESC, r.pos DESC, r.version DESC) = 1)
SELECT CAST(version AS INTEGER) AS version, day AS batch_day, rundate, count(*) AS n_rows,
       count(*) FILTER (written = version) AS n_changed
FROM tables GROUP BY ALL HAVING n_changed > 0"""

CONSUMPTION_ALARMS_SQL = f"""
WITH {_PARSED_HISTORY},
newest AS (SELECT * FROM p WHERE reason IS NULL AND icdid <> '' AND rundate IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY icdid, rundate ORDER BY line_no DESC) = 1),
r AS (SELECT icdid, rundate, kw_dt_seer_by_dd_sqft FROM newest WHERE isfinite(kw_dt_seer_by_dd_sqft))
SELECT r.icdid, r.rundate, r.kw_dt_seer_by_dd_sqft, median(e.kw_dt_seer_by_dd_sqft) AS baseline,
       CAST(count(*) AS INTEGER) AS n_earlier
FROM r JOIN r e ON e.icdid = r.icdid AND e.rundate BETWEEN r.rundate - 30 AND r.rundate - 1
GROUP BY r.icdid, r.rundate, r.kw_dt_seer_by_dd_sqft
HAVING count(*) >= 5 AND baseline > 0 AND r.kw_dt_seer_by_dd_sqft > 4 * baseline"""

DEVICE_PEER_RANKING_SQL = f"""
WITH {_PARSED_TOPIC},
located AS (
  SELECT n.*, (SELECT pl.region FROM places pl
               WHERE isfinite(n.lat) AND isfinite(n.lon)
                 AND {_haversine('n.lat', 'n.lon', 'pl.lat', 'pl.lon')} <= 25
               ORDER BY {_haversine('n.lat', 'n.lon', 'pl.lat', 'pl.lon')}, pl.place_id LIMIT 1) AS region
  FROM newest n),
devices AS (
  SELECT icdid, max_by(region, rundate) FILTER (region IS NOT NULL) AS region,
         count(*) FILTER (isfinite(kw_dt_seer_by_dd_sqft)) AS n_readings,
         median(kw_dt_seer_by_dd_sqft) FILTER (isfinite(kw_dt_seer_by_dd_sqft)) AS kw_index
  FROM located GROUP BY icdid HAVING n_readings > 0)
SELECT icdid, region, n_readings, kw_index, median(kw_index) OVER (PARTITION BY region) AS region_index,
       CAST(rank() OVER (PARTITION BY region ORDER BY kw_index DESC) AS INTEGER) AS rank
FROM devices"""

FILLED_ADDRESSES_SQL = """
SELECT r.icdid, r.rundate, s.state, s.rundate AS source_rundate
FROM stored_readings r LEFT JOIN stored_readings s ON s.icdid = r.icdid AND s.state IS NOT NULL
WHERE r.state IS NULL
QUALIFY row_number() OVER (PARTITION BY r.icdid, r.rundate ORDER BY abs(s.rundate - r.rundate), s.rundate) = 1"""


def _device(line: str) -> str:
    """SQL for the third field of a line, minding quotes in the first two; NULL when empty."""
    field = '("([^"]|"")*"|[^,]*)'
    return f"nullif(regexp_extract({line}, '^{field},{field},([^,\r]*)', 5), '')"


DEVICE_STATUS_SQL = f"""
WITH {_PARSED_TOPIC},
times AS (SELECT DISTINCT partition, "offset", timestamp FROM topic_messages WHERE topic = 'hvac-raw'),
d AS (SELECT {_device('value')} AS device, timestamp, p.* FROM p JOIN times USING (partition, "offset")
      WHERE NOT starts_with(lower(value), 'run_date,')),
latest AS (SELECT * FROM d WHERE reason IS NULL
           QUALIFY row_number() OVER (PARTITION BY device ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1)
SELECT d.device AS icdid, count(*) AS n_records, count(d.reason) AS n_rejected, max(d.timestamp) AS last_seen,
       any_value(l.rundate) AS rundate, any_value(l.runtime) AS runtime, any_value(l.current_used) AS current_used,
       any_value(l.deltat) AS deltat, any_value(l.kw_dt_seer_by_dd_sqft) AS kw_dt_seer_by_dd_sqft
FROM d LEFT JOIN latest l ON l.device = d.device WHERE d.device IS NOT NULL GROUP BY d.device"""


def _erased(line: str) -> str:
    device = f"CASE WHEN contains({line}, ',') THEN {_device(line)} ELSE string_split({line}, chr(9))[3] END"
    return f"coalesce({device} IN ('0000000042', ' 0000000042 '), false)"


ERASED_ROWS_SQL = f"""
SELECT 'history_lines' AS store, count(*) AS n_rows, count(*) FILTER ({_erased('line')}) AS n_removed FROM history_lines
UNION ALL
SELECT 'topic_messages', count(*), count(*) FILTER (coalesce(key IN ('0000000042', ' 0000000042 '), false) OR {_erased('value')})
FROM topic_messages
UNION ALL
SELECT 'device_file_lines', count(*),
       count(*) FILTER (regexp_matches(path, '(^|/)(device=)?(0000000042| 0000000042 )/') OR {_erased('line')})
FROM device_file_lines
UNION ALL
SELECT 'stored_readings', count(*), count(*) FILTER (icdid IN ('0000000042', ' 0000000042 ')) FROM stored_readings"""
