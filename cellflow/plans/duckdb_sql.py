"""The queries restated in plain SQL for DuckDB, as an independent check.

Each constant is one complete statement over views named like the tables
(signals, cells, zones, ...). Ordered steps use plain window functions per
subscriber, so these statements state what the Spark plans must return, not
how they scale. Shared steps are written once as common table expressions.
"""

from __future__ import annotations


def _hav(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Haversine distance in metres (radius 6,371,008.8 m) as a SQL expression."""
    return (
        f"(2 * 6371008.8 * asin(least(1.0, sqrt("
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * "
        f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))"
    )


def _fast(dist: str, t1: str, t2: str, kmh: float = 200.0) -> str:
    return f"({dist} > {kmh} * (epoch_us({t2}) - epoch_us({t1})) / 3600000.0)"


# Cells with a position, their zone by the even-odd rule (smallest zone_id) and district.
CELL_DIM_CTE = """
zone_edges AS (
  SELECT zone_id, district_id, ring[i] AS a,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END] AS b
  FROM (SELECT zone_id, district_id, ring, unnest(generate_series(1, len(ring))) AS i
        FROM zones WHERE ring IS NOT NULL AND len(ring) >= 3)
),
cell_hits AS (
  SELECT c.cell_id, e.zone_id, e.district_id
  FROM cells c, zone_edges e
  WHERE c.lon IS NOT NULL AND c.lat IS NOT NULL
  GROUP BY c.cell_id, e.zone_id, e.district_id
  HAVING sum(CASE WHEN (e.a.lat > c.lat) <> (e.b.lat > c.lat)
                   AND c.lon < e.a.lon + (e.b.lon - e.a.lon) * (c.lat - e.a.lat) / (e.b.lat - e.a.lat)
             THEN 1 ELSE 0 END) % 2 = 1
),
cell_zone AS (
  SELECT c.cell_id, h.zone_id, h.district_id
  FROM cells c
  LEFT JOIN (SELECT cell_id, min(zone_id) AS zone_id, arg_min(district_id, zone_id) AS district_id
             FROM cell_hits GROUP BY cell_id) h ON c.cell_id = h.cell_id
),
cell_dim AS (
  SELECT c.cell_id, c.lon, c.lat, z.zone_id, z.district_id
  FROM cells c JOIN cell_zone z ON c.cell_id = z.cell_id
  WHERE c.lon IS NOT NULL AND c.lat IS NOT NULL
)"""

DEDUP_CTE = """
valid AS (
  SELECT * FROM signals
  WHERE subscriber_id IS NOT NULL AND ts IS NOT NULL AND cell_id IS NOT NULL
),
dedup AS (
  SELECT record_id, subscriber_id, ts, cell_id, event_type, received_ts FROM valid
  QUALIFY row_number() OVER (PARTITION BY subscriber_id, ts, cell_id ORDER BY record_id) = 1
)"""

_P = _hav("p_lon", "p_lat", "lon", "lat")
_N = _hav("lon", "lat", "n_lon", "n_lat")
_PN = _hav("p_lon", "p_lat", "n_lon", "n_lat")

CLEAN_CTE = f"""
located AS (
  SELECT d.record_id, d.subscriber_id, d.ts, d.cell_id, d.event_type, c.lon, c.lat, c.zone_id
  FROM dedup d JOIN cell_dim c ON d.cell_id = c.cell_id
),
drift_nb AS (
  SELECT *,
    lag(ts) OVER w AS p_ts, lag(lon) OVER w AS p_lon, lag(lat) OVER w AS p_lat,
    lead(ts) OVER w AS n_ts, lead(lon) OVER w AS n_lon, lead(lat) OVER w AS n_lat
  FROM located
  WINDOW w AS (PARTITION BY subscriber_id ORDER BY ts, record_id)
),
drift_free AS (
  SELECT record_id, subscriber_id, ts, cell_id, event_type, lon, lat, zone_id FROM drift_nb
  WHERE NOT (p_ts IS NOT NULL AND n_ts IS NOT NULL
             AND {_fast(_P, "p_ts", "ts")} AND {_fast(_N, "ts", "n_ts")}
             AND NOT {_fast(_PN, "p_ts", "n_ts")})
),
pp_nb AS (
  SELECT *,
    lag(cell_id) OVER w AS p_cell, lead(cell_id) OVER w AS n_cell,
    lag(ts) OVER w AS p_ts, lead(ts) OVER w AS n_ts
  FROM drift_free
  WINDOW w AS (PARTITION BY subscriber_id ORDER BY ts, record_id)
),
pp_flag AS (
  SELECT *, coalesce(p_ts IS NOT NULL AND n_ts IS NOT NULL AND p_cell = n_cell AND p_cell <> cell_id
                     AND epoch_us(n_ts) - epoch_us(p_ts) <= 600000000, false) AS is_bounce
  FROM pp_nb
),
pp_carry AS (
  SELECT *, last_value(CASE WHEN NOT is_bounce THEN {{'cell_id': cell_id, 'lon': lon, 'lat': lat, 'zone_id': zone_id}} END
                       IGNORE NULLS) OVER (PARTITION BY subscriber_id ORDER BY ts, record_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anc
  FROM pp_flag
),
ping_pong AS (
  SELECT record_id, subscriber_id, ts, anc.cell_id AS cell_id, event_type, anc.lon AS lon, anc.lat AS lat,
         anc.zone_id AS zone_id, cell_id AS orig_cell_id, is_bounce
  FROM pp_carry
),
clean AS (
  SELECT record_id, subscriber_id, ts, cell_id, event_type, lon, lat, zone_id FROM ping_pong
)"""

VISITS_CTE = """
v_nb AS (
  SELECT *, lag(ts) OVER w AS p_ts, lag(cell_id) OVER w AS p_cell
  FROM clean WINDOW w AS (PARTITION BY subscriber_id ORDER BY ts, record_id)
),
v_flag AS (
  SELECT *, CASE WHEN p_ts IS NULL OR p_cell <> cell_id
                   OR epoch_us(ts) - epoch_us(p_ts) > 3600000000 THEN 1 ELSE 0 END AS f
  FROM v_nb
),
v_seq AS (
  SELECT *, sum(f) OVER (PARTITION BY subscriber_id ORDER BY ts, record_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_seq
  FROM v_flag
),
visits AS (
  SELECT subscriber_id, CAST(visit_seq AS BIGINT) AS visit_seq, any_value(cell_id) AS cell_id,
         any_value(lon) AS lon, any_value(lat) AS lat, any_value(zone_id) AS zone_id,
         min(ts) AS start_ts, max(ts) AS end_ts,
         epoch_us(max(ts)) - epoch_us(min(ts)) AS duration_us, CAST(count(*) AS BIGINT) AS n_records
  FROM v_seq GROUP BY subscriber_id, visit_seq
),
stays AS (SELECT * FROM visits WHERE duration_us >= 900000000)"""

TRIPS_CTE = f"""
t_nb AS (
  SELECT *, lead(cell_id) OVER w AS n_cell, lead(zone_id) OVER w AS n_zone,
         lead(start_ts) OVER w AS n_start, lead(lon) OVER w AS n_lon, lead(lat) OVER w AS n_lat
  FROM stays WINDOW w AS (PARTITION BY subscriber_id ORDER BY visit_seq)
),
trips AS (
  SELECT subscriber_id, cell_id AS origin_cell, n_cell AS dest_cell, zone_id AS origin_zone,
         n_zone AS dest_zone, end_ts AS depart_ts, n_start AS arrive_ts,
         {_hav("lon", "lat", "n_lon", "n_lat")} AS distance_m
  FROM t_nb
  WHERE n_cell IS NOT NULL AND n_cell <> cell_id AND epoch_us(n_start) - epoch_us(end_ts) <= 14400000000
)"""

ANCHORS_CTE = """
night AS (
  SELECT subscriber_id, cell_id, zone_id, sum(duration_us) AS t FROM stays
  WHERE hour(start_ts) >= 21 OR hour(start_ts) < 7 GROUP BY ALL
),
home AS (
  SELECT subscriber_id, cell_id AS home_cell, zone_id AS home_zone FROM night
  QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY t DESC, cell_id) = 1
),
workc AS (
  SELECT s.subscriber_id, s.cell_id, s.zone_id, sum(s.duration_us) AS t
  FROM stays s LEFT JOIN home h ON s.subscriber_id = h.subscriber_id
  WHERE isodow(s.start_ts) <= 5 AND hour(s.start_ts) BETWEEN 9 AND 16
    AND (h.home_cell IS NULL OR s.cell_id <> h.home_cell)
  GROUP BY ALL
),
work AS (
  SELECT subscriber_id, cell_id AS work_cell, zone_id AS work_zone FROM workc
  QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY t DESC, cell_id) = 1
),
anchors AS (
  SELECT s.subscriber_id, h.home_cell, h.home_zone, w.work_cell, w.work_zone
  FROM (SELECT DISTINCT subscriber_id FROM stays) s
  LEFT JOIN home h ON s.subscriber_id = h.subscriber_id
  LEFT JOIN work w ON s.subscriber_id = w.subscriber_id
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_CLEAN = _with(CELL_DIM_CTE, DEDUP_CTE, CLEAN_CTE)
_STAYS = _with(CELL_DIM_CTE, DEDUP_CTE, CLEAN_CTE, VISITS_CTE)
_TRIPS = _with(CELL_DIM_CTE, DEDUP_CTE, CLEAN_CTE, VISITS_CTE, TRIPS_CTE)
_ANCHORS = _with(CELL_DIM_CTE, DEDUP_CTE, CLEAN_CTE, VISITS_CTE, ANCHORS_CTE)
_TRIPS_ANCHORS = _with(CELL_DIM_CTE, DEDUP_CTE, CLEAN_CTE, VISITS_CTE, TRIPS_CTE, ANCHORS_CTE)

VALIDATE_SIGNALS_SQL = """
SELECT record_id, subscriber_id, ts, cell_id, event_type, received_ts,
  CASE WHEN subscriber_id IS NULL THEN 'null_subscriber' WHEN ts IS NULL THEN 'null_ts'
       WHEN cell_id IS NULL THEN 'null_cell' END AS reject_reason
FROM signals"""

DEDUPLICATE_SIGNALS_SQL = _with(DEDUP_CTE) + " SELECT * FROM dedup"

ASSIGN_ZONES_SQL = _with(CELL_DIM_CTE) + " SELECT cell_id, zone_id, district_id FROM cell_zone"

LOCATE_RECORDS_SQL = _with(CELL_DIM_CTE) + """
SELECT s.record_id, s.subscriber_id, s.ts, s.cell_id, s.event_type, c.lon, c.lat, c.zone_id
FROM signals s JOIN cell_dim c ON s.cell_id = c.cell_id"""

UNKNOWN_CELL_RECORDS_SQL = """
SELECT * FROM signals s
WHERE s.cell_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cells c WHERE c.cell_id = s.cell_id)"""

REMOVE_DRIFT_SQL = _CLEAN + " SELECT * FROM drift_free"
SUPPRESS_PING_PONG_SQL = _CLEAN + " SELECT * FROM ping_pong"
CLEAN_SIGNALS_SQL = _CLEAN + " SELECT * FROM clean"
CELL_VISITS_SQL = _STAYS + " SELECT * FROM visits"
DETECT_STAYS_SQL = _STAYS + " SELECT * FROM stays"
EXTRACT_TRIPS_SQL = _TRIPS + " SELECT * FROM trips"
HOME_WORK_SQL = _ANCHORS + " SELECT * FROM anchors"

OD_MATRIX_SQL = _TRIPS + """
SELECT origin_zone, dest_zone, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(DISTINCT subscriber_id) AS BIGINT) AS n_subscribers
FROM trips WHERE origin_zone IS NOT NULL AND dest_zone IS NOT NULL
GROUP BY origin_zone, dest_zone"""

_ALL = _with(CELL_DIM_CTE, DEDUP_CTE, CLEAN_CTE, VISITS_CTE, TRIPS_CTE, ANCHORS_CTE)


def _hour(col: str) -> str:
    return f"time_bucket(INTERVAL 1 HOUR, {col})"


PSEUDONYMIZE_SUBSCRIBERS_SQL = """
SELECT record_id, CASE WHEN subscriber_id IS NOT NULL
         THEN sha256('sK3y-2024:' || CAST(subscriber_id AS VARCHAR)) END AS subscriber_id,
       ts, cell_id, event_type, received_ts
FROM signals"""

KEEP_ACTIVE_SQL = _with(DEDUP_CTE) + """
SELECT subscriber_id, CAST(count(DISTINCT CAST(ts AS DATE)) AS BIGINT) AS n_days,
       CAST(count(*) AS BIGINT) AS n_records
FROM dedup GROUP BY subscriber_id
HAVING count(DISTINCT CAST(ts AS DATE)) >= 7 AND count(*) >= 50"""

STEP_METRICS_SQL = _CLEAN + f""",
st AS (
  SELECT *, lag(ts) OVER w AS p_ts, lag(lon) OVER w AS p_lon, lag(lat) OVER w AS p_lat
  FROM clean WINDOW w AS (PARTITION BY subscriber_id ORDER BY ts, record_id)
)
SELECT record_id, subscriber_id, ts, cell_id,
  CASE WHEN p_ts IS NOT NULL THEN {_hav("p_lon", "p_lat", "lon", "lat")} END AS step_m,
  epoch_us(ts) - epoch_us(p_ts) AS step_us,
  CASE WHEN p_ts IS NOT NULL AND epoch_us(ts) <> epoch_us(p_ts)
       THEN ({_hav("p_lon", "p_lat", "lon", "lat")} / 1000.0) / ((epoch_us(ts) - epoch_us(p_ts)) / 3600000000.0)
  END AS speed_kmh
FROM st"""

POSITIONS_CTE = """
pos_nb AS (
  SELECT *, lead(ts) OVER (PARTITION BY subscriber_id ORDER BY ts, record_id) AS n_ts FROM clean
),
pos_rng AS (
  SELECT *, CAST(ceil(epoch_us(ts) / 3600000000.0) AS BIGINT) * 3600000000 AS first_slot,
         least(epoch_us(ts) + 3600000000, coalesce(epoch_us(n_ts), epoch_us(ts) + 3600000000)) - 1 AS last_us
  FROM pos_nb
),
positions AS (
  SELECT make_timestamp(s) AS slot_ts, subscriber_id, record_id, cell_id, zone_id
  FROM (SELECT *, unnest(generate_series(first_slot, last_us, 3600000000)) AS s
        FROM pos_rng WHERE first_slot <= last_us)
)"""

POSITIONS_AT_SQL = _with(CELL_DIM_CTE, DEDUP_CTE, CLEAN_CTE, POSITIONS_CTE) + " SELECT * FROM positions"

TOP_LOCATIONS_SQL = _STAYS + """,
pc AS (SELECT subscriber_id, cell_id, CAST(sum(duration_us) AS BIGINT) AS total_us FROM stays GROUP BY ALL),
rk AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY subscriber_id ORDER BY total_us DESC, cell_id) AS INTEGER) AS rank,
         sum(total_us) OVER (PARTITION BY subscriber_id) AS allt
  FROM pc
)
SELECT subscriber_id, rank, cell_id, total_us,
       CASE WHEN allt <> 0 THEN total_us / allt END AS share
FROM rk WHERE rank <= 3"""

MOBILITY_METRICS_SQL = _STAYS + f""",
ctr AS (SELECT subscriber_id, count(*) AS n, avg(lon) AS clon, avg(lat) AS clat FROM stays GROUP BY ALL),
pc AS (SELECT subscriber_id, cell_id, count(*) AS c FROM stays GROUP BY ALL),
ent AS (
  SELECT p.subscriber_id, count(*) AS n_cells, sum(-(p.c / ctr.n) * log2(p.c / ctr.n)) AS h
  FROM pc p JOIN ctr USING (subscriber_id) GROUP BY ALL
),
sp AS (
  SELECT s.subscriber_id, avg(pow({_hav("s.lon", "s.lat", "ctr.clon", "ctr.clat")}, 2)) AS msd
  FROM stays s JOIN ctr USING (subscriber_id) GROUP BY ALL
)
SELECT ctr.subscriber_id, CAST(ctr.n AS BIGINT) AS n_stays, CAST(ent.n_cells AS BIGINT) AS n_cells,
       CASE WHEN ent.n_cells = 1 THEN 0.0 ELSE sqrt(sp.msd) END AS radius_gyration_m,
       CASE WHEN ent.n_cells = 1 THEN 0.0 ELSE ent.h END AS entropy_bits
FROM ctr JOIN ent USING (subscriber_id) JOIN sp USING (subscriber_id)"""

OD_MATRIX_HOURLY_SQL = _TRIPS + f"""
SELECT {_hour("depart_ts")} AS bucket_ts, origin_zone, dest_zone, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(DISTINCT subscriber_id) AS BIGINT) AS n_subscribers
FROM trips WHERE origin_zone IS NOT NULL AND dest_zone IS NOT NULL GROUP BY ALL"""

OD_DISTRICT_MATRIX_SQL = _TRIPS + """
SELECT CASE WHEN isodow(t.depart_ts) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_kind,
       zo.district_id AS origin_district, zd.district_id AS dest_district,
       CAST(count(*) AS BIGINT) AS n_trips, CAST(count(DISTINCT t.subscriber_id) AS BIGINT) AS n_subscribers,
       avg(t.distance_m) AS mean_distance_m
FROM trips t JOIN zones zo ON t.origin_zone = zo.zone_id JOIN zones zd ON t.dest_zone = zd.zone_id
GROUP BY ALL"""

PURPOSE_CTE = """
purposed AS (
  SELECT t.*, CASE
    WHEN coalesce((t.origin_cell = a.home_cell AND t.dest_cell = a.work_cell)
               OR (t.origin_cell = a.work_cell AND t.dest_cell = a.home_cell), false) THEN 'hbw'
    WHEN coalesce(t.origin_cell = a.home_cell OR t.dest_cell = a.home_cell, false) THEN 'hbo'
    ELSE 'nhb' END AS purpose
  FROM trips t LEFT JOIN anchors a ON t.subscriber_id = a.subscriber_id
)"""

OD_BY_PURPOSE_SQL = _ALL + "," + PURPOSE_CTE + """
SELECT purpose, origin_zone, dest_zone, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(DISTINCT subscriber_id) AS BIGINT) AS n_subscribers
FROM purposed WHERE origin_zone IS NOT NULL AND dest_zone IS NOT NULL GROUP BY ALL"""

COMMUTE_MATRIX_SQL = _ANCHORS + f"""
SELECT a.home_zone, a.work_zone, CAST(count(*) AS BIGINT) AS n_subscribers,
       avg({_hav("h.lon", "h.lat", "w.lon", "w.lat")}) AS mean_distance_m
FROM anchors a JOIN cell_dim h ON a.home_cell = h.cell_id JOIN cell_dim w ON a.work_cell = w.cell_id
WHERE a.home_zone IS NOT NULL AND a.work_zone IS NOT NULL
GROUP BY ALL"""

ZONE_POPULATION_CTE = """
residents AS (SELECT home_zone, count(*) AS r FROM anchors WHERE home_zone IS NOT NULL GROUP BY ALL),
weights AS (
  SELECT a.subscriber_id, coalesce(z.population / r.r, 0.0) AS weight
  FROM anchors a LEFT JOIN residents r ON a.home_zone = r.home_zone
  LEFT JOIN zones z ON a.home_zone = z.zone_id
),
zone_pop AS (
  SELECT p.slot_ts, p.zone_id, CAST(count(*) AS BIGINT) AS n_present,
         sum(coalesce(w.weight, 0.0)) AS est_population
  FROM positions p LEFT JOIN weights w ON p.subscriber_id = w.subscriber_id
  WHERE p.zone_id IS NOT NULL GROUP BY ALL
)"""

ZONE_POPULATION_SQL = _with(CELL_DIM_CTE, DEDUP_CTE, CLEAN_CTE, POSITIONS_CTE, VISITS_CTE, ANCHORS_CTE,
                            ZONE_POPULATION_CTE) + " SELECT * FROM zone_pop"

CELL_LOAD_SQL = _with(CELL_DIM_CTE, DEDUP_CTE) + f""",
lr AS (
  SELECT {_hour("d.ts")} AS bucket_ts, d.cell_id, c.zone_id,
         CASE WHEN c.zone_id IS NOT NULL THEN c.district_id END AS district_id, d.subscriber_id
  FROM dedup d JOIN cell_dim c ON d.cell_id = c.cell_id
),
g AS (
  SELECT GROUPING(bucket_ts, cell_id, zone_id, district_id) AS gid, bucket_ts, cell_id, zone_id, district_id,
         CAST(count(*) AS BIGINT) AS n_records, CAST(count(DISTINCT subscriber_id) AS BIGINT) AS n_subscribers
  FROM lr
  GROUP BY GROUPING SETS ((bucket_ts, cell_id), (bucket_ts, zone_id), (bucket_ts, district_id), (bucket_ts))
)
SELECT CASE gid WHEN 3 THEN 'cell' WHEN 5 THEN 'zone' WHEN 6 THEN 'district' ELSE 'total' END AS level,
       bucket_ts, cell_id, zone_id, district_id, n_records, n_subscribers
FROM g WHERE NOT (gid = 5 AND zone_id IS NULL) AND NOT (gid = 6 AND district_id IS NULL)"""

CELL_TRANSITIONS_SQL = _STAYS + """,
mv AS (
  SELECT cell_id AS from_cell, lead(cell_id) OVER w AS to_cell, end_ts, lead(start_ts) OVER w AS n_start
  FROM visits WINDOW w AS (PARTITION BY subscriber_id ORDER BY visit_seq)
),
c AS (
  SELECT from_cell, to_cell, CAST(count(*) AS BIGINT) AS n_moves FROM mv
  WHERE to_cell IS NOT NULL AND to_cell <> from_cell AND epoch_us(n_start) - epoch_us(end_ts) <= 3600000000
  GROUP BY ALL
)
SELECT from_cell, to_cell, n_moves, n_moves / sum(n_moves) OVER (PARTITION BY from_cell) AS share FROM c"""

SUPPRESS_SMALL_COUNTS_SQL = "SELECT * FROM (" + OD_MATRIX_SQL + ") WHERE n_subscribers >= 15"

NIGHT_POPULATION_VS_CENSUS_SQL = _ANCHORS + """,
r AS (SELECT home_zone AS zone_id, count(*) AS n FROM anchors WHERE home_zone IS NOT NULL GROUP BY ALL)
SELECT z.zone_id, z.district_id, z.population, CAST(coalesce(r.n, 0) AS BIGINT) AS n_residents,
       CASE WHEN coalesce(r.n, 0) <> 0 AND z.population IS NOT NULL THEN z.population / r.n END AS expansion,
       CASE WHEN z.population IS NOT NULL AND z.population <> 0 THEN coalesce(r.n, 0) / z.population END AS penetration
FROM zones z LEFT JOIN r ON z.zone_id = r.zone_id"""

ZONE_DWELL_HOURS_SQL = _STAYS + """,
parts AS (
  SELECT subscriber_id, zone_id, CAST(d AS DATE) AS date,
         epoch_us(least(end_ts, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY))
           - epoch_us(greatest(start_ts, CAST(d AS TIMESTAMP))) AS us
  FROM (SELECT *, unnest(generate_series(CAST(CAST(start_ts AS DATE) AS TIMESTAMP),
                                         CAST(CAST(end_ts AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
        FROM stays WHERE zone_id IS NOT NULL)
)
SELECT date, zone_id, sum(us) / 3600000000.0 AS person_hours,
       CAST(count(DISTINCT subscriber_id) AS BIGINT) AS n_subscribers
FROM parts WHERE us > 0 GROUP BY ALL"""

TRIP_DISTANCE_HISTOGRAM_SQL = _TRIPS + """,
b AS (
  SELECT CASE WHEN isodow(depart_ts) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_kind,
         CASE WHEN distance_m >= 20000 THEN 20000 WHEN distance_m >= 10000 THEN 10000
              WHEN distance_m >= 5000 THEN 5000 WHEN distance_m >= 2000 THEN 2000
              WHEN distance_m >= 1000 THEN 1000 ELSE 0 END AS bin_lo_m
  FROM trips
),
grid AS (
  SELECT k AS day_kind, CAST(l AS BIGINT) AS bin_lo_m
  FROM (VALUES ('weekday'), ('weekend')) t(k), (VALUES (0), (1000), (2000), (5000), (10000), (20000)) u(l)
),
c AS (SELECT day_kind, bin_lo_m, count(*) AS n FROM b GROUP BY ALL),
j AS (SELECT g.day_kind, g.bin_lo_m, CAST(coalesce(c.n, 0) AS BIGINT) AS n_trips
      FROM grid g LEFT JOIN c ON g.day_kind = c.day_kind AND g.bin_lo_m = c.bin_lo_m)
SELECT day_kind, bin_lo_m, n_trips,
       CASE WHEN sum(n_trips) OVER (PARTITION BY day_kind) > 0
            THEN n_trips / sum(n_trips) OVER (PARTITION BY day_kind) END AS share
FROM j"""

TRIP_DURATION_BY_OD_SQL = _TRIPS + """,
d AS (SELECT origin_zone, dest_zone, CAST(floor((epoch_us(arrive_ts) - epoch_us(depart_ts)) / 1000000) AS BIGINT) AS s
      FROM trips WHERE origin_zone IS NOT NULL AND dest_zone IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY origin_zone, dest_zone ORDER BY s) AS rn,
             count(*) OVER (PARTITION BY origin_zone, dest_zone) AS n FROM d)
SELECT origin_zone, dest_zone, CAST(max(n) AS BIGINT) AS n_trips,
       CAST(max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN s END) AS BIGINT) AS median_s,
       CAST(min(s) AS BIGINT) AS min_s, CAST(max(s) AS BIGINT) AS max_s
FROM r GROUP BY ALL"""

COMMUTES_CTE = """
commutes AS (
  SELECT t.*, a.home_zone FROM trips t JOIN anchors a ON t.subscriber_id = a.subscriber_id
  WHERE a.home_cell IS NOT NULL AND a.work_cell IS NOT NULL
    AND t.origin_cell = a.home_cell AND t.dest_cell = a.work_cell
    AND isodow(t.depart_ts) <= 5 AND hour(t.depart_ts) BETWEEN 5 AND 11
)"""

COMMUTE_TIME_BY_HOME_ZONE_SQL = _ALL + "," + COMMUTES_CTE + """,
ps AS (SELECT subscriber_id, home_zone, avg((epoch_us(arrive_ts) - epoch_us(depart_ts)) / 1000000.0) AS m,
              count(*) AS n FROM commutes GROUP BY ALL)
SELECT home_zone, CAST(count(*) AS BIGINT) AS n_commuters, CAST(sum(n) AS BIGINT) AS n_commutes,
       avg(m) AS mean_commute_s
FROM ps WHERE home_zone IS NOT NULL GROUP BY ALL"""

ZONE_INFLOW_OUTFLOW_HOURLY_SQL = _TRIPS + f""",
t AS (SELECT * FROM trips WHERE origin_zone IS NOT NULL AND dest_zone IS NOT NULL AND origin_zone <> dest_zone),
f AS (
  SELECT {_hour("depart_ts")} AS hour_ts, origin_zone AS zone_id, 0 AS i, 1 AS o FROM t
  UNION ALL
  SELECT {_hour("arrive_ts")} AS hour_ts, dest_zone AS zone_id, 1 AS i, 0 AS o FROM t
)
SELECT hour_ts, zone_id, CAST(sum(i) AS BIGINT) AS n_in, CAST(sum(o) AS BIGINT) AS n_out,
       CAST(sum(i) - sum(o) AS BIGINT) AS net
FROM f GROUP BY ALL"""

HOME_RELOCATION_SQL = _STAYS + """,
wk AS (SELECT *, CAST(date_trunc('week', start_ts) AS DATE) AS week_start FROM stays
       WHERE hour(start_ts) >= 21 OR hour(start_ts) < 7),
pc AS (SELECT subscriber_id, week_start, cell_id, zone_id, sum(duration_us) AS t FROM wk GROUP BY ALL),
hw AS (SELECT subscriber_id, week_start, zone_id AS new_zone FROM pc
       QUALIFY row_number() OVER (PARTITION BY subscriber_id, week_start ORDER BY t DESC, cell_id) = 1),
kn AS (SELECT *, lag(new_zone) OVER (PARTITION BY subscriber_id ORDER BY week_start) AS prev_zone
       FROM hw WHERE new_zone IS NOT NULL)
SELECT subscriber_id, week_start, prev_zone, new_zone FROM kn
WHERE prev_zone IS NOT NULL AND prev_zone <> new_zone"""

VISITORS_BY_ZONE_SQL = _CLEAN + """
SELECT CAST(ts AS DATE) AS date, zone_id, CAST(count(DISTINCT subscriber_id) AS BIGINT) AS n_visitors,
       CAST(count(*) AS BIGINT) AS n_records
FROM clean c
WHERE zone_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.subscriber_id = c.subscriber_id)
GROUP BY ALL"""

SEGMENT_ACTIVITY_DAILY_SQL = _with(DEDUP_CTE) + """
SELECT CAST(d.ts AS DATE) AS date, coalesce(s.segment, 'roamer') AS segment, d.event_type,
       CAST(count(*) AS BIGINT) AS n_records, CAST(count(DISTINCT d.subscriber_id) AS BIGINT) AS n_subscribers
FROM dedup d LEFT JOIN subscribers s ON d.subscriber_id = s.subscriber_id
GROUP BY ALL"""

SUBSCRIBER_DAILY_SUMMARY_SQL = _CLEAN + f""",
st AS (
  SELECT *, lag(ts) OVER w AS p_ts, lag(lon) OVER w AS p_lon, lag(lat) OVER w AS p_lat
  FROM clean WINDOW w AS (PARTITION BY subscriber_id ORDER BY ts, record_id)
),
sm AS (
  SELECT *, CASE WHEN p_ts IS NOT NULL THEN {_hav("p_lon", "p_lat", "lon", "lat")} END AS step_m,
         CASE WHEN p_ts IS NOT NULL AND epoch_us(ts) <> epoch_us(p_ts)
              THEN ({_hav("p_lon", "p_lat", "lon", "lat")} / 1000.0) / ((epoch_us(ts) - epoch_us(p_ts)) / 3600000000.0)
         END AS speed_kmh
  FROM st
)
SELECT subscriber_id, CAST(ts AS DATE) AS date, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(DISTINCT cell_id) AS BIGINT) AS n_cells, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(coalesce(step_m, 0.0)) AS distance_m, max(speed_kmh) AS max_speed_kmh
FROM sm GROUP BY ALL"""

TRIP_TOURS_SQL = _ALL + """,
tt AS (
  SELECT t.*, a.home_cell,
         sum(CASE WHEN t.origin_cell = a.home_cell THEN 1 ELSE 0 END)
           OVER (PARTITION BY t.subscriber_id ORDER BY t.depart_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tour
  FROM trips t JOIN anchors a ON t.subscriber_id = a.subscriber_id WHERE a.home_cell IS NOT NULL
),
te AS (
  SELECT *, min(CASE WHEN dest_cell = home_cell THEN depart_ts END) OVER (PARTITION BY subscriber_id, tour) AS tend
  FROM tt WHERE tour > 0
)
SELECT subscriber_id, min(depart_ts) AS start_ts, max(arrive_ts) AS end_ts, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(DISTINCT CASE WHEN dest_cell <> home_cell THEN dest_cell END) AS BIGINT) AS n_places
FROM te WHERE tend IS NOT NULL AND depart_ts <= tend GROUP BY subscriber_id, tour"""

REJECTS_SUMMARY_SQL = _with(DEDUP_CTE) + """,
r AS (
  SELECT CAST(received_ts AS DATE) AS date, CAST(count(*) AS BIGINT) AS n_rows,
         CAST(count(*) FILTER (WHERE subscriber_id IS NULL) AS BIGINT) AS n_null_subscriber,
         CAST(count(*) FILTER (WHERE subscriber_id IS NOT NULL AND ts IS NULL) AS BIGINT) AS n_null_ts,
         CAST(count(*) FILTER (WHERE subscriber_id IS NOT NULL AND ts IS NOT NULL AND cell_id IS NULL) AS BIGINT) AS n_null_cell,
         count(*) FILTER (WHERE subscriber_id IS NOT NULL AND ts IS NOT NULL AND cell_id IS NOT NULL) AS v
  FROM signals GROUP BY ALL
),
k AS (SELECT CAST(received_ts AS DATE) AS date, count(*) AS n FROM dedup GROUP BY ALL)
SELECT r.date, n_rows, n_null_subscriber, n_null_ts, n_null_cell,
       CAST(v - coalesce(k.n, 0) AS BIGINT) AS n_duplicates, CAST(coalesce(k.n, 0) AS BIGINT) AS n_kept
FROM r LEFT JOIN k ON r.date = k.date"""

LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (SELECT CAST(ts AS DATE) AS date, epoch_us(received_ts) - epoch_us(ts) AS lag FROM signals WHERE ts IS NOT NULL)
SELECT date, CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 600000000 THEN 'on_time'
                  WHEN lag <= 21600000000 THEN 'late' WHEN lag <= 86400000000 THEN 'very_late'
                  ELSE 'next_days' END AS band,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_s
FROM l GROUP BY ALL"""

DUPLICATE_REPORT_SQL = """
WITH v AS (SELECT * FROM signals WHERE subscriber_id IS NOT NULL AND ts IS NOT NULL AND cell_id IS NOT NULL),
rd AS (SELECT CAST(ts AS DATE) AS date, 'redelivered' AS kind, count(*) - count(DISTINCT record_id) AS n FROM v GROUP BY ALL),
pk AS (SELECT subscriber_id, ts, cell_id, count(DISTINCT record_id) AS ids FROM v GROUP BY ALL),
dl AS (SELECT CAST(ts AS DATE) AS date, 'double_logged' AS kind, sum(ids - 1) AS n FROM pk GROUP BY ALL),
u AS (SELECT * FROM rd UNION ALL SELECT * FROM dl)
SELECT date, kind, CAST(n AS BIGINT) AS n_extra FROM u WHERE n > 0"""

UNKNOWN_CELLS_REPORT_SQL = _with(DEDUP_CTE) + """
SELECT d.cell_id, CAST(count(*) AS BIGINT) AS n_records, CAST(count(DISTINCT subscriber_id) AS BIGINT) AS n_subscribers,
       min(ts) AS first_ts, max(ts) AS last_ts,
       d.cell_id IN (SELECT cell_id FROM cell_updates WHERE action = 'add') AS in_change_log
FROM dedup d WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.cell_id = d.cell_id)
GROUP BY d.cell_id"""

OBSERVATION_GAPS_SQL = _with(DEDUP_CTE) + f""",
g AS (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY subscriber_id ORDER BY ts, record_id)) AS gap
      FROM dedup)
SELECT subscriber_id, CAST(count(*) AS BIGINT) AS n_records,
       CAST(coalesce(floor(max(gap) / 1000000), 0) AS BIGINT) AS longest_gap_s,
       CAST(count(DISTINCT {_hour("ts")}) AS BIGINT) AS n_hours_active,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 3600000000.0 AS span_hours
FROM g GROUP BY subscriber_id"""

CELL_PEAK_HOURS_TOPK_SQL = _with(CELL_DIM_CTE, DEDUP_CTE) + f""",
h AS (SELECT d.cell_id, {_hour("d.ts")} AS hr, count(DISTINCT d.subscriber_id) AS n
      FROM dedup d JOIN cell_dim c ON d.cell_id = c.cell_id GROUP BY ALL),
pk AS (SELECT cell_id, CAST(hr AS DATE) AS date, hr AS peak_hour, n FROM h
       QUALIFY row_number() OVER (PARTITION BY cell_id, CAST(hr AS DATE) ORDER BY n DESC, hr) = 1),
rk AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY n DESC, cell_id) AS rank FROM pk)
SELECT date, CAST(rank AS INTEGER) AS rank, cell_id, peak_hour, CAST(n AS BIGINT) AS n_subscribers
FROM rk WHERE rank <= 10"""

CELL_HANDOVER_PAIRS_SQL = _with(CELL_DIM_CTE, DEDUP_CTE) + f""",
l AS (SELECT d.record_id, d.subscriber_id, d.ts, d.cell_id FROM dedup d JOIN cell_dim c ON d.cell_id = c.cell_id),
nb AS (SELECT *, lead(cell_id) OVER w AS n_cell, lead(ts) OVER w AS n_ts
       FROM l WINDOW w AS (PARTITION BY subscriber_id ORDER BY ts, record_id)),
p AS (SELECT subscriber_id, least(cell_id, n_cell) AS cell_a, greatest(cell_id, n_cell) AS cell_b FROM nb
      WHERE n_cell IS NOT NULL AND n_cell <> cell_id AND epoch_us(n_ts) - epoch_us(ts) <= 60000000),
c AS (SELECT cell_a, cell_b, count(*) AS n_pairs, count(DISTINCT subscriber_id) AS n_subscribers FROM p GROUP BY ALL)
SELECT c.cell_a, c.cell_b, CAST(n_pairs AS BIGINT) AS n_pairs, CAST(n_subscribers AS BIGINT) AS n_subscribers,
       {_hav("a.lon", "a.lat", "b.lon", "b.lat")} AS distance_m
FROM c LEFT JOIN cell_dim a ON c.cell_a = a.cell_id LEFT JOIN cell_dim b ON c.cell_b = b.cell_id"""

DAILY_CHAINS_SQL = _STAYS + """,
o AS (SELECT *, lag(cell_id) OVER (PARTITION BY subscriber_id, CAST(start_ts AS DATE) ORDER BY visit_seq) AS p
      FROM stays),
c AS (SELECT subscriber_id, CAST(start_ts AS DATE) AS d, list(cell_id ORDER BY visit_seq) AS cells
      FROM o WHERE p IS NULL OR p <> cell_id GROUP BY ALL),
ch AS (SELECT subscriber_id, d,
              array_to_string(list_transform(cells, lambda x: CAST(list_position(list_distinct_ordered, x) AS VARCHAR)), '-') AS chain
       FROM (SELECT *, list_reduce(list_transform(cells, lambda x: [x]),
                                   lambda acc, y: CASE WHEN list_contains(acc, y[1]) THEN acc ELSE list_concat(acc, y) END)
                       AS list_distinct_ordered FROM c))
SELECT chain, CAST(count(*) AS BIGINT) AS n_subscriber_days, CAST(count(DISTINCT subscriber_id) AS BIGINT) AS n_subscribers
FROM ch GROUP BY chain"""

HOME_DETECTION_VALIDATION_SQL = _ANCHORS + """,
lt AS (SELECT * FROM travel_survey
       QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY survey_date DESC, survey_id DESC) = 1)
SELECT lt.subscriber_id, lt.home_zone_id AS reported_zone, a.home_zone AS detected_zone,
       lt.home_zone_id = a.home_zone AS same_zone,
       (lt.home_zone_id // 100) = (a.home_zone // 100) AS same_district
FROM lt LEFT JOIN anchors a ON lt.subscriber_id = a.subscriber_id"""

INGEST_SIGNALS_DAILY_SQL = _with(DEDUP_CTE) + " SELECT *, CAST(ts AS DATE) AS date FROM dedup"

STAYS_TABLE_SQL = DETECT_STAYS_SQL
OD_MATRIX_JOB_SQL = SUPPRESS_SMALL_COUNTS_SQL
POPULATION_BY_HOUR_JOB_SQL = ZONE_POPULATION_SQL

FEED_CTE = r"""
fp AS (
  SELECT line_id, src_file,
    CASE WHEN regexp_full_match(regexp_replace(msisdn, '^\s+|\s+$', '', 'g'), '[0-9]{1,19}')
         THEN try_cast(regexp_replace(msisdn, '^\s+|\s+$', '', 'g') AS BIGINT) END AS subscriber_id,
    CASE WHEN regexp_full_match(regexp_replace(evt_time, '^\s+|\s+$', '', 'g'),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(regexp_replace(evt_time, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(regexp_replace(lac, '^\s+|\s+$', '', 'g'), '[0-9]+')
         THEN try_cast(regexp_replace(lac, '^\s+|\s+$', '', 'g') AS INTEGER) END AS plac,
    CASE WHEN regexp_full_match(regexp_replace(ci, '^\s+|\s+$', '', 'g'), '[0-9]+')
         THEN try_cast(regexp_replace(ci, '^\s+|\s+$', '', 'g') AS INTEGER) END AS pci,
    CASE upper(regexp_replace(evt, '^\s+|\s+$', '', 'g'))
      WHEN 'MOC' THEN 'call_out' WHEN 'MTC' THEN 'call_in' WHEN 'SMS' THEN 'sms' WHEN 'GPRS' THEN 'data'
      WHEN 'HO' THEN 'handover' WHEN 'LU' THEN 'location_update' WHEN 'PLU' THEN 'periodic_update'
      WHEN 'ATT' THEN 'attach' WHEN 'DET' THEN 'detach' END AS event_type
  FROM feed_lines
),
fk AS (
  SELECT fp.line_id AS record_id, fp.subscriber_id, fp.ts, c.cell_id, fp.event_type, fp.src_file
  FROM fp JOIN cells c ON fp.plac = c.lac AND fp.pci = c.ci
  WHERE fp.subscriber_id IS NOT NULL AND fp.ts IS NOT NULL
),
feed_kept AS (
  SELECT * FROM fk QUALIFY row_number() OVER (PARTITION BY subscriber_id, ts, cell_id ORDER BY record_id) = 1
)"""

INGEST_FEED_LINES_SQL = _with(FEED_CTE) + " SELECT * FROM feed_kept"

UNIFIED_SIGNALS_SQL = _with(DEDUP_CTE, FEED_CTE) + """,
u AS (
  SELECT 0 AS rk, 'signals' AS source, record_id, subscriber_id, ts, cell_id, event_type FROM dedup
  UNION ALL
  SELECT 1 AS rk, 'feed' AS source, record_id, subscriber_id, ts, cell_id, event_type FROM feed_kept
)
SELECT source, record_id, subscriber_id, ts, cell_id, event_type FROM u
QUALIFY row_number() OVER (PARTITION BY subscriber_id, ts, cell_id ORDER BY rk, record_id) = 1"""

STREAM_KEYS_CTE = """
stream_keys AS (
  SELECT DISTINCT s.subscriber_id, s.ts, s.cell_id, c.zone_id
  FROM signals s JOIN cell_dim c ON s.cell_id = c.cell_id
  WHERE s.subscriber_id IS NOT NULL AND s.ts IS NOT NULL
    AND epoch_us(s.received_ts) - epoch_us(s.ts) <= 600000000
)"""

STREAM_ZONE_ACTIVITY_SQL = _with(CELL_DIM_CTE, STREAM_KEYS_CTE) + f"""
SELECT {_hour("ts")} AS window_start, {_hour("ts")} + INTERVAL 1 HOUR AS window_end, zone_id,
       CAST(count(*) AS BIGINT) AS n_records, CAST(count(DISTINCT subscriber_id) AS BIGINT) AS n_subscribers
FROM stream_keys WHERE zone_id IS NOT NULL GROUP BY ALL"""

LIVE_ZONE_ACTIVITY_SQL = STREAM_ZONE_ACTIVITY_SQL

STREAM_CELL_LOAD_ALERTS_SQL = _with(CELL_DIM_CTE, STREAM_KEYS_CTE) + """
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, cell_id,
       CAST(count(DISTINCT subscriber_id) AS BIGINT) AS n_subscribers, CAST(count(*) AS BIGINT) AS n_records
FROM stream_keys GROUP BY ALL HAVING count(DISTINCT subscriber_id) >= 50"""

STREAM_CELL_SESSIONS_SQL = _with(CELL_DIM_CTE, STREAM_KEYS_CTE) + """,
g AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER w) < 3600000000 THEN 0 ELSE 1 END AS f
      FROM stream_keys WINDOW w AS (PARTITION BY subscriber_id, cell_id ORDER BY ts)),
s AS (SELECT *, sum(f) OVER (PARTITION BY subscriber_id, cell_id ORDER BY ts
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT subscriber_id, cell_id, min(ts) AS session_start, max(ts) + INTERVAL 1 HOUR AS session_end,
       CAST(count(*) AS BIGINT) AS n_records
FROM s GROUP BY subscriber_id, cell_id, sid"""

STREAM_LATE_RECORDS_SQL = f"""
SELECT {_hour("received_ts")} AS hour_ts, CAST(count(*) AS BIGINT) AS n_late,
       CAST(floor(max(epoch_us(received_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_lag_s,
       CAST(count(DISTINCT subscriber_id) AS BIGINT) AS n_subscribers
FROM signals WHERE ts IS NOT NULL AND epoch_us(received_ts) - epoch_us(ts) > 600000000
GROUP BY ALL"""

NEXT_ZONE_PREDICTOR_SQL = _STAYS + """,
zs AS (SELECT * FROM stays WHERE zone_id IS NOT NULL),
tr AS (SELECT subscriber_id, lag(zone_id) OVER w AS a, zone_id AS b,
              start_ts < TIMESTAMP '2024-03-25 00:00:00' AS train
       FROM zs WINDOW w AS (PARTITION BY subscriber_id ORDER BY visit_seq)),
m AS (SELECT subscriber_id, a, b AS pred FROM
        (SELECT subscriber_id, a, b, count(*) AS c FROM tr WHERE train AND a IS NOT NULL GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY subscriber_id, a ORDER BY c DESC, b) = 1)
SELECT t.subscriber_id, CAST(count(*) AS BIGINT) AS n_test, CAST(count(m.pred) AS BIGINT) AS n_predicted,
       CAST(count(*) FILTER (WHERE m.pred = t.b) AS BIGINT) AS n_correct
FROM tr t LEFT JOIN m ON t.subscriber_id = m.subscriber_id AND t.a = m.a
WHERE NOT t.train AND t.a IS NOT NULL
GROUP BY t.subscriber_id"""
