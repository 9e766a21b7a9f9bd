"""Reference SQL (DuckDB dialect) for the jobs whose result is fully determined.

Each constant is one self-contained statement over the tables registered as
views under their own names.  They restate each job's rules in plain SQL with
whole-table windows and joins, so the tests can compare a Spark plan with an
independent single-node computation of the same answer.
"""

from __future__ import annotations

# -- shared expressions -----------------------------------------------------


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _int(x: str, t: str = "INTEGER") -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[\\x00-\\x20]*[+-]?[0-9]+[\\x00-\\x20]*') "
        f"THEN TRY_CAST({_trim(x)} AS {t}) END"
    )


def _dec(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[\\x00-\\x20]*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)[\\x00-\\x20]*') "
        f"THEN TRY_CAST({_trim(x)} AS DOUBLE) END"
    )


def _tokens(line: str, sep: str) -> str:
    stripped = f"regexp_replace({line}, '{sep}+$', '')"
    return (
        f"CASE WHEN {line} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, '{sep}') END"
    )


def _words(line: str) -> str:
    return f"list_filter(regexp_split_to_array(lower({line}), '[^a-z0-9_]+'), lambda w: w <> '')"


GEO_RECORDS = f"""
geo_split AS (
  SELECT DISTINCT partition, "offset", kafka_ts, string_split({_trim('value')}, ',') AS f
  FROM geo_activity_lines WHERE value IS NOT NULL),
geo AS (
  SELECT partition, "offset", kafka_ts, f[1] AS uid, f[2] AS aid, f[3] AS time,
         {_int('f[4]')} AS event_type, {_dec('f[5]')} AS lng, {_dec('f[6]')} AS lat
  FROM geo_split
  WHERE len(f) >= 6 AND {_int('f[4]')} IS NOT NULL AND {_dec('f[5]')} IS NOT NULL AND {_dec('f[6]')} IS NOT NULL)
"""

ACTIVITY_RECORDS = f"""
act_split AS (
  SELECT DISTINCT partition, "offset", string_split({_trim('value')}, ',') AS f
  FROM activity_lines WHERE value IS NOT NULL),
act AS (
  SELECT partition, "offset", f[1] AS uid, f[2] AS aid, f[3] AS time, {_int('f[4]')} AS event_type, f[5] AS province
  FROM act_split WHERE len(f) >= 5 AND {_int('f[4]')} IS NOT NULL)
"""

TIMED_RECORDS = f"""
timed_split AS (
  SELECT DISTINCT partition, "offset", arrival_ts, string_split({_trim('line')}, ',') AS f
  FROM timed_lines WHERE line IS NOT NULL),
timed AS (
  SELECT partition, "offset", arrival_ts, {_int('f[1]', 'BIGINT')} AS ts_ms, f[2] AS key, {_int('f[3]')} AS value
  FROM timed_split
  WHERE len(f) >= 3 AND {_int('f[1]', 'BIGINT')} IS NOT NULL AND {_int('f[3]')} IS NOT NULL)
"""

PAIR_RECORDS = f"""
pairs AS (
  SELECT seq, arrival_ts, string_split(line, ',')[1] AS key, {_int("string_split(line, ',')[2]")} AS value
  FROM pair_lines
  WHERE len(string_split(line, ',')) >= 2 AND {_int("string_split(line, ',')[2]")} IS NOT NULL)
"""

NUMBER_RECORDS = f"""
nums AS (
  SELECT seq, arrival_ts, {_int('line')} AS value FROM number_lines WHERE {_int('line')} IS NOT NULL)
"""

PROVINCE_OF_POINT = """
LEFT JOIN province_boxes b
  ON g.lng >= b.min_lng AND g.lng < b.max_lng AND g.lat >= b.min_lat AND g.lat < b.max_lat
"""

LATEST_NAMES = """
names AS (
  SELECT aid, name FROM (
    SELECT aid, name, row_number() OVER (PARTITION BY aid ORDER BY id DESC) AS rn FROM activity_dim)
  WHERE rn = 1)
"""

# -- ingestion --------------------------------------------------------------

LANDED_TOPIC_SQL = """
SELECT DISTINCT partition, "offset", kafka_ts, value FROM geo_activity_lines WHERE value IS NOT NULL
"""

ACTIVITY_RECORDS_SQL = f"""
WITH {ACTIVITY_RECORDS}
SELECT partition, "offset", uid, aid, '' AS activity_name, time, event_type, province,
       0.0::DOUBLE AS lng, 0.0::DOUBLE AS lat, 1 AS count
FROM act
"""

GEO_ACTIVITY_RECORDS_SQL = f"""
WITH {GEO_RECORDS}
SELECT partition, "offset", uid, aid, '' AS activity_name, time, event_type, NULL::VARCHAR AS province,
       lng, lat, 1 AS count
FROM geo
"""

REJECTED_GEO_LINES_SQL = f"""
WITH {GEO_RECORDS}
SELECT DISTINCT l.partition, l."offset", l.kafka_ts, l.value
FROM geo_activity_lines l ANTI JOIN geo g ON l.partition = g.partition AND l."offset" = g."offset"
WHERE l.value IS NOT NULL
"""

TIMED_RECORDS_SQL = f"""
WITH {TIMED_RECORDS}
SELECT partition, "offset", arrival_ts, ts_ms, epoch_ms(ts_ms) AS ts, key, value FROM timed
"""

KEY_VALUE_RECORDS_SQL = f"""
WITH {PAIR_RECORDS}
SELECT seq, arrival_ts, key, value FROM pairs
"""

NUMBER_RECORDS_SQL = f"""
WITH {NUMBER_RECORDS}
SELECT seq, arrival_ts, value FROM nums
"""

RESPONSE_PROVINCES_SQL = """
SELECT request_id,
  CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.regeocode') = 'OBJECT'
        AND json_array_length(json_keys(json_extract(body, '$.regeocode'))) > 0
        AND json_type(body, '$.regeocode.addressComponent.province') = 'VARCHAR'
       THEN json_extract_string(body, '$.regeocode.addressComponent.province') END AS province
FROM geo_responses
"""

DOUBLED_NUMBERS_SQL = f"""
WITH {NUMBER_RECORDS}
SELECT seq, value, 2 * CAST(value AS BIGINT) AS doubled, 1 AS one FROM nums
"""

EVEN_NUMBERS_SQL = f"""
WITH {NUMBER_RECORDS}
SELECT seq, value FROM nums WHERE value % 2 = 0
"""

# -- words ------------------------------------------------------------------

COMMA_TOKENS_SQL = f"""
WITH t AS (SELECT line_id, {_tokens('line', ',')} AS toks FROM feed_lines)
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM t
"""

LOWER_WORDS_SQL = f"""
WITH t AS (SELECT line_id, {_words('line')} AS ws FROM feed_lines)
SELECT line_id, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS word FROM t
"""

COMMA_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT unnest({_tokens('line', ',')}) AS word FROM feed_lines)
SELECT word, count(*) AS count FROM t GROUP BY word
"""

LOWER_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT unnest({_words('line')}) AS word FROM feed_lines)
SELECT word, count(*) AS count FROM t GROUP BY word
"""

SPACE_WORD_RUNNING_COUNTS_SQL = f"""
WITH t AS (SELECT unnest({_tokens('line', ' ')}) AS word FROM feed_lines)
SELECT word, row_number() OVER (PARTITION BY word) AS count FROM t
"""

H_WORD_RUNNING_COUNTS_SQL = f"""
WITH t AS (SELECT unnest({_tokens('line', ' ')}) AS word FROM feed_lines)
SELECT word, row_number() OVER (PARTITION BY word) AS count FROM t WHERE starts_with(word, 'h')
"""

H_TOKENS_SQL = f"""
WITH t AS (SELECT line_id, {_tokens('line', ' ')} AS toks FROM feed_lines),
u AS (SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM t)
SELECT line_id, pos, token FROM u WHERE starts_with(token, 'h')
"""

PRINTED_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT unnest({_tokens('line', ',')}) AS word FROM feed_lines),
c AS (SELECT word, count(*) AS n FROM t GROUP BY word)
SELECT '(' || word || ',' || CAST(n AS VARCHAR) || ')' AS line FROM c
"""

FEED_SOURCE_LINES_SQL = "SELECT source, line FROM feed_lines"

PAIR_LINE_TEXT_SQL = "SELECT line FROM pair_lines"

# -- keyed ------------------------------------------------------------------

KEY_TOTALS_SQL = f"""
WITH {PAIR_RECORDS}
SELECT key, sum(value)::BIGINT AS total FROM pairs GROUP BY key
"""

KEYED_RECORDS_SQL = f"""
WITH {PAIR_RECORDS}
SELECT seq, key, value FROM pairs
"""

RUNNING_TOTALS_SQL = f"""
WITH {PAIR_RECORDS}
SELECT seq, key, sum(value) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total
FROM pairs
"""

RUNNING_REDUCED_SQL = f"""
WITH {PAIR_RECORDS}
SELECT seq, key, sum(value) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS reduced
FROM pairs
"""

RUNNING_MAXIMA_SQL = f"""
WITH {PAIR_RECORDS}
SELECT seq, key, max(value) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_max
FROM pairs
"""

RUNNING_ACTIVITY_COUNTS_SQL = f"""
WITH {GEO_RECORDS}
SELECT partition, "offset", aid, event_type,
  count(*) OVER w AS count,
  first_value(uid) OVER wf AS uid, first_value(time) OVER wf AS time,
  first_value(lng) OVER wf AS lng, first_value(lat) OVER wf AS lat
FROM geo
WINDOW w AS (PARTITION BY aid, event_type ORDER BY kafka_ts, partition, "offset" ROWS UNBOUNDED PRECEDING),
       wf AS (PARTITION BY aid, event_type ORDER BY kafka_ts, partition, "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

# -- activity ---------------------------------------------------------------

ACTIVITY_COUNTS_SQL = f"""
WITH {GEO_RECORDS}
SELECT aid, event_type, count(*) AS count FROM geo GROUP BY aid, event_type
"""

ACTIVITY_COUNT_LINES_SQL = f"""
WITH {GEO_RECORDS},
c AS (SELECT aid, event_type, count(*) AS n FROM geo GROUP BY aid, event_type)
SELECT '(' || aid || ',' || CAST(event_type AS VARCHAR) || ',' || CAST(n AS VARCHAR) || ')' AS line FROM c
"""

COUNTS_BY_PROVINCE_SQL = f"""
WITH {GEO_RECORDS}
SELECT g.aid, g.event_type, coalesce(b.province, '') AS province, count(*) AS count
FROM geo g {PROVINCE_OF_POINT}
GROUP BY 1, 2, 3
"""

PROVINCE_HASH_ENTRIES_SQL = f"""
WITH {GEO_RECORDS},
c AS (SELECT g.aid, g.event_type, coalesce(b.province, '') AS province, count(*) AS n
      FROM geo g {PROVINCE_OF_POINT} GROUP BY 1, 2, 3)
SELECT 'ACT_COUNT' AS hash, aid || '_' || CAST(event_type AS VARCHAR) || '_' || province AS field,
       CAST(n AS VARCHAR) AS value
FROM c
"""

LOCATED_ACTIVITY_SQL = f"""
WITH {GEO_RECORDS}
SELECT g.partition, g."offset", g.uid, g.aid, '' AS activity_name, g.time, g.event_type,
       coalesce(b.province, '') AS province, g.lng, g.lat, 1 AS count
FROM geo g {PROVINCE_OF_POINT}
"""

POINT_PROVINCES_SQL = f"""
WITH {GEO_RECORDS},
pts AS (SELECT DISTINCT lng, lat FROM geo)
SELECT g.lng, g.lat, b.province FROM pts g {PROVINCE_OF_POINT}
"""

NAMED_ACTIVITY_SQL = f"""
WITH {ACTIVITY_RECORDS}, {LATEST_NAMES}
SELECT a.partition, a."offset", a.uid, a.aid,
       CASE WHEN n.aid IS NULL THEN '' ELSE n.name END AS activity_name,
       a.time, a.event_type, a.province, 0.0::DOUBLE AS lng, 0.0::DOUBLE AS lat, 1 AS count
FROM act a LEFT JOIN names n ON a.aid = n.aid
"""

NAMES_BY_ID_SQL = f"""
WITH {ACTIVITY_RECORDS}, {LATEST_NAMES}
SELECT a.partition, a."offset", CASE WHEN n.aid IS NULL THEN '' ELSE n.name END AS name
FROM act a LEFT JOIN names n ON a.aid = n.aid
"""

DOCUMENT_NAMES_SQL = f"""
WITH {ACTIVITY_RECORDS}
SELECT a.partition, a."offset", a.aid AS key, json_extract_string(d.source, '$.name') AS name
FROM act a JOIN activity_docs d ON d.doc_id = a.aid
WHERE json_extract_string(d.source, '$.name') IS NOT NULL
"""

LABELLED_EVENTS_SQL = f"""
WITH {GEO_RECORDS},
codes(code, label) AS (VALUES (1, 'view'), (2, 'click'), (3, 'signup'), (4, 'purchase'), (5, 'error'))
SELECT g.partition, g."offset", g.event_type, c.label FROM geo g LEFT JOIN codes c ON g.event_type = c.code
"""

# -- windows ----------------------------------------------------------------

KEY_COUNT_WINDOWS_SQL = f"""
WITH {PAIR_RECORDS},
n AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn FROM pairs)
SELECT key, (rn - 1) // 5 AS window_index, sum(value)::BIGINT AS total
FROM n GROUP BY key, (rn - 1) // 5 HAVING count(*) = 5
"""

FEED_COUNT_WINDOWS_SQL = f"""
WITH {NUMBER_RECORDS},
n AS (SELECT value, row_number() OVER (ORDER BY seq) AS rn FROM nums)
SELECT (rn - 1) // 5 AS window_index, sum(value)::BIGINT AS total
FROM n GROUP BY (rn - 1) // 5 HAVING count(*) = 5
"""


def _tumbling(records: str, keys: str, time_us: str, size_us: int) -> str:
    k = f"{keys}, " if keys else ""
    return f"""
WITH {records},
w AS (SELECT {k}value, (({time_us}) // {size_us}) * {size_us} AS ws FROM src)
SELECT {k}make_timestamp(ws) AS window_start, make_timestamp(ws + {size_us}) AS window_end,
       sum(value)::BIGINT AS total
FROM w GROUP BY {k}ws
"""


def _sliding(records: str, keys: str, time_us: str, size_us: int, slide_us: int) -> str:
    k = f"{keys}, " if keys else ""
    n = size_us // slide_us
    return f"""
WITH {records},
w AS (SELECT {k}value, (({time_us}) // {slide_us} - i) * {slide_us} AS ws
      FROM src, (SELECT unnest(range({n})) AS i))
SELECT {k}make_timestamp(ws) AS window_start, make_timestamp(ws + {size_us}) AS window_end,
       sum(value)::BIGINT AS total
FROM w GROUP BY {k}ws
"""


def _sessions(records: str, time_us: str, gap_us: int) -> str:
    return f"""
WITH {records},
t AS (SELECT key, value, {time_us} AS t FROM src),
s AS (SELECT key, value, t,
        CASE WHEN lag(t) OVER (PARTITION BY key ORDER BY t) IS NULL
               OR t - lag(t) OVER (PARTITION BY key ORDER BY t) > {gap_us} THEN 1 ELSE 0 END AS st FROM t),
g AS (SELECT key, value, t, sum(st) OVER (PARTITION BY key ORDER BY t, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT key, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + {gap_us}) AS session_end,
       sum(value)::BIGINT AS total
FROM g GROUP BY key, sid
"""


_PAIR_SRC = PAIR_RECORDS + ", src AS (SELECT key, value, arrival_ts FROM pairs)"
_NUM_SRC = NUMBER_RECORDS + ", src AS (SELECT value, arrival_ts FROM nums)"
_TIMED_SRC = TIMED_RECORDS + ", src AS (SELECT key, value, ts_ms FROM timed)"

KEY_ARRIVAL_WINDOWS_SQL = _tumbling(_PAIR_SRC, "key", "epoch_us(arrival_ts)", 5_000_000)
FEED_ARRIVAL_WINDOWS_SQL = _tumbling(_NUM_SRC, "", "epoch_us(arrival_ts)", 5_000_000)
KEY_ARRIVAL_SLIDING_SQL = _sliding(_PAIR_SRC, "key", "epoch_us(arrival_ts)", 10_000_000, 5_000_000)
FEED_ARRIVAL_SLIDING_SQL = _sliding(_NUM_SRC, "", "epoch_us(arrival_ts)", 10_000_000, 5_000_000)
KEY_ARRIVAL_SESSIONS_SQL = _sessions(_PAIR_SRC, "epoch_us(arrival_ts)", 5_000_000)
EVENT_TIME_WINDOWS_SQL = _tumbling(_TIMED_SRC, "key", "ts_ms * 1000", 5_000_000)
EVENT_TIME_SLIDING_SQL = _sliding(_TIMED_SRC, "key", "ts_ms * 1000", 6_000_000, 2_000_000)
EVENT_TIME_SESSIONS_SQL = _sessions(_TIMED_SRC, "ts_ms * 1000", 5_000_000)

CLOSED_WINDOWS_SQL = f"""
WITH {TIMED_RECORDS},
w AS (SELECT key, (ts_ms // 5000) * 5000 AS ws, sum(value)::BIGINT AS total FROM timed GROUP BY 1, 2)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, total,
       ws + 4999 <= (SELECT max(ts_ms) FROM timed) AS closed
FROM w
"""

LATE_RECORDS_SQL = f"""
WITH {TIMED_RECORDS},
m AS (SELECT partition, "offset", ts_ms, (ts_ms // 5000) * 5000 AS ws,
        max(ts_ms) OVER (ORDER BY arrival_ts, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM timed)
SELECT partition, "offset", epoch_ms(ts_ms) AS ts, epoch_ms(ws) AS window_start,
       coalesce(ws + 4999 <= seen, false) AS late
FROM m
"""

ON_TIME_WINDOWS_SQL = f"""
WITH {TIMED_RECORDS},
m AS (SELECT key, value, (ts_ms // 5000) * 5000 AS ws,
        max(ts_ms) OVER (ORDER BY arrival_ts, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM timed)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, sum(value)::BIGINT AS total
FROM m WHERE NOT coalesce(ws + 4999 <= seen, false)
GROUP BY key, ws
"""

COMPLETE_WINDOWS_SQL = f"""
WITH {TIMED_RECORDS},
p AS (SELECT partition, max(ts_ms) AS progress FROM timed GROUP BY partition),
lo AS (SELECT partition AS lagging, progress AS low FROM p ORDER BY progress, partition LIMIT 1),
w AS (SELECT key, (ts_ms // 5000) * 5000 AS ws, sum(value)::BIGINT AS total FROM timed GROUP BY 1, 2)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, total,
       ws + 4999 <= lo.low AS complete, CAST(lo.lagging AS INTEGER) AS lagging_partition
FROM w, lo
"""

COMPLETE_SLIDING_WINDOWS_SQL = f"""
WITH {TIMED_RECORDS},
p AS (SELECT partition, max(ts_ms) AS progress FROM timed GROUP BY partition),
lo AS (SELECT partition AS lagging, progress AS low FROM p ORDER BY progress, partition LIMIT 1),
w AS (SELECT key, (ts_ms // 2000 - i) * 2000 AS ws, sum(value)::BIGINT AS total
      FROM timed, (SELECT unnest(range(3)) AS i) GROUP BY 1, 2)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 6000) AS window_end, total,
       ws + 5999 <= lo.low AS complete, CAST(lo.lagging AS INTEGER) AS lagging_partition
FROM w, lo
"""

_SEEN_BEFORE = f"""{TIMED_RECORDS},
m AS (SELECT *, (ts_ms // 5000) * 5000 AS ws,
        max(ts_ms) OVER (ORDER BY arrival_ts, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM timed)"""

LATE_SIDE_OUTPUT_SQL = f"""
WITH {_SEEN_BEFORE}
SELECT partition, "offset", arrival_ts, epoch_ms(ts_ms) AS ts, key, value, epoch_ms(ws) AS window_start
FROM m WHERE ws + 4999 <= seen
"""

LATE_BY_DELAY_SQL = f"""
WITH {_SEEN_BEFORE},
d(delay_s) AS (VALUES (0), (2), (5), (10), (30), (60), (600), (3600), (86400)),
f AS (SELECT delay_s, key, ws, value, coalesce(ws + 4999 <= seen - 1000 * delay_s, false) AS late FROM m, d)
SELECT delay_s, count(*) AS records, count(*) FILTER (late) AS late_records,
       coalesce(sum(value) FILTER (late), 0)::BIGINT AS late_total,
       count(DISTINCT (key, ws)) FILTER (late) AS short_windows
FROM f GROUP BY delay_s
"""

# -- reports ----------------------------------------------------------------

REJECTED_ACTIVITY_LINES_SQL = f"""
WITH {ACTIVITY_RECORDS}
SELECT DISTINCT l.partition, l."offset", l.kafka_ts, l.value
FROM activity_lines l ANTI JOIN act a ON l.partition = a.partition AND l."offset" = a."offset"
WHERE l.value IS NOT NULL
"""

REJECTED_VALUE_LINES_SQL = f"""
WITH {TIMED_RECORDS}, {PAIR_RECORDS}, nums AS (SELECT seq FROM number_lines WHERE {_int('line')} IS NOT NULL)
SELECT DISTINCT 'timed_lines' AS feed, l.partition, l."offset" AS position, l.arrival_ts, l.line
FROM timed_lines l ANTI JOIN timed t ON l.partition = t.partition AND l."offset" = t."offset"
WHERE l.line IS NOT NULL
UNION ALL
SELECT 'pair_lines', NULL, l.seq, l.arrival_ts, l.line FROM pair_lines l ANTI JOIN pairs p ON l.seq = p.seq
UNION ALL
SELECT 'number_lines', NULL, l.seq, l.arrival_ts, l.line FROM number_lines l ANTI JOIN nums n ON l.seq = n.seq
"""


def _balance(topic: str, text: str, valid: str) -> str:
    return f"""
SELECT '{topic}' AS topic, l.partition, count(*) AS landed, count(*) - count(DISTINCT l."offset") AS repeated,
  count(DISTINCT l."offset") FILTER (l.{text} IS NULL) AS null_values,
  count(DISTINCT l."offset") FILTER (l.{text} IS NOT NULL AND v."offset" IS NULL) AS rejected,
  count(DISTINCT v."offset") AS valid,
  max(l."offset") - min(l."offset") + 1 - count(DISTINCT l."offset") AS missing_offsets
FROM {topic} l LEFT JOIN {valid} v ON l.partition = v.partition AND l."offset" = v."offset"
GROUP BY l.partition"""


TOPIC_BALANCE_SQL = f"WITH {GEO_RECORDS}, {ACTIVITY_RECORDS}, {TIMED_RECORDS}" + " UNION ALL ".join(
    [
        _balance("geo_activity_lines", "value", "geo"),
        _balance("activity_lines", "value", "act"),
        _balance("timed_lines", "line", "timed"),
    ]
)

COUNTS_BY_NAME_SQL = f"""
WITH {ACTIVITY_RECORDS}, {LATEST_NAMES}
SELECT CASE WHEN n.aid IS NULL THEN '' ELSE n.name END AS activity_name, a.event_type, count(*) AS count
FROM act a LEFT JOIN names n ON a.aid = n.aid GROUP BY 1, 2
"""

_MOMENT = (
    f"CASE WHEN regexp_full_match({_trim('time')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    f"THEN TRY_CAST({_trim('time')} AS TIMESTAMP) END"
)

DAILY_ACTIVITY_SQL = f"""
WITH {GEO_RECORDS}, {ACTIVITY_RECORDS}, {LATEST_NAMES},
r AS (SELECT uid, aid, event_type, CAST({_MOMENT} AS DATE) AS day FROM geo
      UNION ALL SELECT uid, aid, event_type, CAST({_MOMENT} AS DATE) FROM act),
f AS (SELECT *, min(day) OVER (PARTITION BY uid, aid, event_type) AS first FROM r)
SELECT f.day, f.aid, f.event_type, CASE WHEN n.aid IS NULL THEN '' ELSE n.name END AS activity_name,
       count(*) AS events, count(DISTINCT uid) AS users, count(DISTINCT uid) FILTER (day = first) AS new_users
FROM f LEFT JOIN names n ON f.aid = n.aid GROUP BY 1, 2, 3, 4
"""

USER_SUMMARIES_SQL = f"""
WITH {GEO_RECORDS}, {ACTIVITY_RECORDS},
r AS (SELECT uid, aid, {_MOMENT} AS t FROM geo UNION ALL SELECT uid, aid, {_MOMENT} FROM act)
SELECT uid, count(*) AS events, min(t) AS first_time, min(struct_pack(t := t, a := aid)) FILTER (t IS NOT NULL).a AS first_aid,
       max(t) AS last_time, max(struct_pack(t := t, a := aid)) FILTER (t IS NOT NULL).a AS last_aid
FROM r GROUP BY uid
"""

HOURLY_LOAD_SQL = f"""
WITH {GEO_RECORDS},
c AS (SELECT date_trunc('hour', {_MOMENT}) AS hour, count(*) AS events FROM geo WHERE {_MOMENT} IS NOT NULL GROUP BY 1),
h AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM c)
SELECT h.hour, coalesce(c.events, 0) AS events FROM h LEFT JOIN c USING (hour)
"""

HOUR_PROFILE_SQL = f"""
WITH {GEO_RECORDS}, {ACTIVITY_RECORDS},
r AS (SELECT uid, aid, {_MOMENT} AS t FROM geo UNION ALL SELECT uid, aid, {_MOMENT} FROM act),
a AS (SELECT DISTINCT aid, CAST(h AS INTEGER) AS hour FROM r, range(24) x(h) WHERE t IS NOT NULL)
SELECT a.aid, a.hour, count(r.t) AS events, count(DISTINCT r.uid) AS users
FROM a LEFT JOIN r ON r.aid = a.aid AND hour(r.t) = a.hour GROUP BY 1, 2
"""

HOURLY_LEADERS_SQL = f"""
WITH {GEO_RECORDS},
c AS (SELECT date_trunc('hour', {_MOMENT}) AS hour, event_type, aid, count(*) AS events FROM geo GROUP BY 1, 2, 3)
SELECT hour, event_type, aid, events, CAST(rank() OVER (PARTITION BY hour, event_type ORDER BY events DESC) AS INTEGER) AS rank
FROM c WHERE hour IS NOT NULL QUALIFY rank <= 10
"""

UNANSWERED_POINTS_SQL = f"""
WITH {GEO_RECORDS},
p AS (SELECT lng, lat, count(*) AS records FROM geo GROUP BY 1, 2),
r AS (SELECT lng, lat, status, row_number() OVER (PARTITION BY lng, lat ORDER BY fetched_at DESC, request_id DESC) AS newest,
        coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT'
          AND json_type(body, '$.regeocode') = 'OBJECT'
          AND json_array_length(json_keys(json_extract(body, '$.regeocode'))) > 0 END, false) AS answer
      FROM geo_responses),
a AS (SELECT lng, lat, count(*) AS attempts, bool_or(answer) AS answered, max(status) FILTER (newest = 1) AS last_status
      FROM r GROUP BY 1, 2)
SELECT p.lng, p.lat, p.records, coalesce(a.attempts, 0) AS attempts, a.last_status
FROM p LEFT JOIN a ON p.lng = a.lng AND p.lat = a.lat WHERE NOT coalesce(a.answered, false)
"""
