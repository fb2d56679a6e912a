"""Reference SQL (DuckDB dialect) stating what the deterministic reports return.

Each constant is one query over views named like the tables (case_panel,
country_continent, counter_feed, topic_messages).  It is written
independently of the Spark code, row by row and with window functions,
and the tests compare each report with it.
"""

from __future__ import annotations


def _norm(x: str) -> str:
    """Name normalisation: lower case, commas to spaces, runs of white space collapsed, trimmed."""
    return f"trim(regexp_replace(replace(lower({x}), ',', ' '), '\\s+', ' ', 'g'))"


def _state_key(state: str = "state", country: str = "country") -> str:
    return (f"CASE WHEN {state} IS NULL OR {_norm(state)} IN ('', 'nan') "
            f"THEN {_norm(country)} ELSE {_norm(state)} END")


def _int_or_zero(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN coalesce(try_cast({x} AS BIGINT), 0) ELSE 0 END"


_FEED_TEXT = ("data", "stato", "ricoverati", "deceduti", "totale_casi", "dimessi_guariti", "tamponi", "note")
_HEADER_COPY = " AND ".join(f"coalesce({c} = '{c}', false)" for c in _FEED_TEXT)
_REPORT_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DAY = (f"CASE WHEN regexp_full_match(data, '{_REPORT_TIME}') "
        f"THEN CAST(try_strptime(substr(data, 1, 10), '%Y-%m-%d') AS DATE) END")

_FEED_CTES = f"""
feed AS (SELECT * FROM counter_feed WHERE NOT ({_HEADER_COPY})),
parsed AS (
  SELECT stato AS area, {_DAY} AS day, {_int_or_zero('dimessi_guariti')} AS healed,
         {_int_or_zero('tamponi')} AS swabs, received_at
  FROM feed),
loaded AS (SELECT * FROM parsed WHERE day IS NOT NULL),
latest AS (
  SELECT area, day, healed, swabs, received_at, reports FROM (
    SELECT *, row_number() OVER (PARTITION BY area, day ORDER BY received_at DESC, healed DESC, swabs DESC) AS rn,
           count(*) OVER (PARTITION BY area, day) AS reports
    FROM loaded) WHERE rn = 1),
inc AS (
  SELECT l.area, l.day, l.healed, l.swabs,
         l.healed - coalesce(p.healed, 0) AS healed_inc, l.swabs - coalesce(p.swabs, 0) AS swabs_inc
  FROM latest l LEFT JOIN latest p ON p.area = l.area AND p.day = l.day - 1)
"""

DROP_HEADER_ROWS_SQL = f"SELECT * FROM counter_feed WHERE NOT ({_HEADER_COPY})"

QUARANTINE_COUNTER_ROWS_SQL = f"""
SELECT * FROM counter_feed WHERE NOT ({_HEADER_COPY}) AND ({_DAY}) IS NULL
"""

LOAD_COUNTERS_SQL = f"WITH {_FEED_CTES} SELECT area, day, healed, swabs, received_at FROM loaded"

COUNTER_FEED_LATEST_SQL = f"WITH {_FEED_CTES} SELECT * FROM latest"

COUNTER_DAILY_INCREMENTS_SQL = f"WITH {_FEED_CTES} SELECT * FROM inc"

WEEKLY_COUNTER_TOTALS_SQL = f"""
WITH {_FEED_CTES}
SELECT area, CAST(date_trunc('week', day) AS DATE) AS week_start, 'W' || weekofyear(day) AS week,
       CAST(sum(healed_inc) AS BIGINT) AS healed, CAST(sum(swabs_inc) AS BIGINT) AS swabs,
       count(*) AS days
FROM inc GROUP BY ALL
"""

WEEKLY_COUNTER_MEANS_SQL = f"""
WITH {_FEED_CTES}
SELECT area, CAST(date_trunc('week', day) AS DATE) AS week_start, 'W' || weekofyear(day) AS week,
       avg(healed_inc) AS healed, avg(swabs_inc) AS swabs, count(*) AS days
FROM inc GROUP BY ALL
"""

NATIONAL_WEEKLY_COUNTER_MEANS_SQL = f"""
WITH {_FEED_CTES},
nat AS (SELECT day, sum(healed) AS healed, sum(swabs) AS swabs FROM latest GROUP BY day),
ninc AS (SELECT n.day, n.healed - coalesce(p.healed, 0) AS h, n.swabs - coalesce(p.swabs, 0) AS s
         FROM nat n LEFT JOIN nat p ON p.day = n.day - 1)
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, 'W' || weekofyear(day) AS week,
       avg(h) AS healed, avg(s) AS swabs, count(*) AS days
FROM ninc GROUP BY ALL
"""

LOAD_REGIONS_SQL = f"""
SELECT DISTINCT {_norm('name')} AS country, {_norm('region')} AS continent FROM country_continent
"""

_PANEL_CTES = f"""
regions AS ({LOAD_REGIONS_SQL}),
dedup AS (SELECT DISTINCT * FROM case_panel),
keyed AS (SELECT {_state_key()} AS state_key, {_norm('country')} AS country_key, COLUMNS('^d_') FROM dedup),
merged AS (
  SELECT state_key AS state, country_key AS country, label, CAST(sum(cumulative) AS BIGINT) AS cumulative
  FROM (UNPIVOT keyed ON COLUMNS('^d_') INTO NAME label VALUE cumulative)
  GROUP BY ALL),
axis AS (SELECT DISTINCT label, CAST(strptime(substr(label, 3), '%Y_%m_%d') AS DATE) AS day FROM merged),
cum AS (
  SELECT m.state, m.country, a.day, CAST(a.day - (SELECT min(day) FROM axis) AS INTEGER) AS pos, m.cumulative
  FROM merged m JOIN axis a USING (label)),
daily AS (
  SELECT state, country, day, pos,
         CASE WHEN pos = 0 THEN cumulative
              ELSE greatest(cumulative - lag(cumulative) OVER (PARTITION BY state, country ORDER BY pos), 0) END AS daily
  FROM cum),
trend AS (
  SELECT state, country,
    CAST(count(*) * sum(CAST(pos AS HUGEINT) * daily) - sum(CAST(pos AS HUGEINT)) * sum(CAST(daily AS HUGEINT)) AS DOUBLE)
    / CAST(nullif(count(*) * sum(CAST(pos AS HUGEINT) * pos) - sum(CAST(pos AS HUGEINT)) * sum(CAST(pos AS HUGEINT)), 0) AS DOUBLE) AS slope
  FROM daily GROUP BY state, country),
mdaily AS (
  SELECT *, CAST(date_trunc('month', day) AS DATE) AS month_start,
         pos - min(pos) OVER (PARTITION BY state, country, date_trunc('month', day)) AS x
  FROM daily),
mtrend AS (
  SELECT month_start, CAST(month(month_start) AS INTEGER) AS month, state, country, CAST(count(*) AS INTEGER) AS days,
    CAST(count(*) * sum(CAST(x AS HUGEINT) * daily) - sum(CAST(x AS HUGEINT)) * sum(CAST(daily AS HUGEINT)) AS DOUBLE)
    / CAST(nullif(count(*) * sum(CAST(x AS HUGEINT) * x) - sum(CAST(x AS HUGEINT)) * sum(CAST(x AS HUGEINT)), 0) AS DOUBLE) AS slope
  FROM mdaily GROUP BY month_start, state, country),
top AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY slope DESC, state, country) AS INTEGER) AS rank, state, country, slope
    FROM trend WHERE slope IS NOT NULL) WHERE rank <= 100),
top_continent AS (SELECT t.rank, t.state, t.country, r.continent, t.slope FROM top t JOIN regions r USING (country)),
ctotals AS (
  SELECT c.continent, d.day, CAST(sum(d.daily) AS BIGINT) AS total, count(*) AS areas
  FROM daily d JOIN top_continent c USING (state, country) GROUP BY ALL),
mtop AS (
  SELECT * FROM (
    SELECT month_start, month, CAST(row_number() OVER (PARTITION BY month_start ORDER BY slope DESC, state, country) AS INTEGER) AS rank,
           state, country, slope
    FROM mtrend WHERE slope IS NOT NULL) WHERE rank <= 50)
"""


def _weekly(source: str, keys: str, mode: str) -> str:
    if mode == "truncated":
        stats = """CAST(s // n AS DOUBLE) AS avg_value,
       sqrt(CAST(ss - 2 * (s // n) * s + n * (s // n) * (s // n) AS DOUBLE) / n) AS dev_std"""
    else:
        stats = """CAST(s AS DOUBLE) / n AS avg_value,
       sqrt(CAST(n * ss - s * s AS DOUBLE) / (CAST(n AS DOUBLE) * n)) AS dev_std, n AS days"""
    return f"""
SELECT {keys}, week_start, 'W' || weekofyear(week_start) AS week, max_value, min_value,
       {stats}
FROM (SELECT {keys}, CAST(date_trunc('week', day) AS DATE) AS week_start,
             CAST(max(v) AS BIGINT) AS max_value, CAST(min(v) AS BIGINT) AS min_value,
             CAST(count(*) AS HUGEINT) AS n, sum(CAST(v AS HUGEINT)) AS s,
             sum(CAST(v AS HUGEINT) * v) AS ss
      FROM {source} GROUP BY ALL)
"""


PANEL_CUMULATIVE_LONG_SQL = f"WITH {_PANEL_CTES} SELECT state, country, day, pos, cumulative FROM cum"

PANEL_DAILY_INCREMENTS_SQL = f"WITH {_PANEL_CTES} SELECT state, country, day, pos, daily FROM daily"

PANEL_CORRECTIONS_SQL = f"""
WITH {_PANEL_CTES},
steps AS (SELECT state, country, day, pos, cumulative AS current,
                 lag(cumulative) OVER (PARTITION BY state, country ORDER BY pos) AS previous FROM cum)
SELECT state, country, day, previous, current, previous - current AS fall
FROM steps WHERE pos > 0 AND current < previous
"""

PANEL_ENTITIES_SQL = f"""
WITH raw AS (SELECT {_state_key()} AS state, {_norm('country')} AS country,
                    (state IS NULL OR {_norm('state')} IN ('', 'nan')) AS country_level FROM case_panel),
dist AS (SELECT {_state_key()} AS state, {_norm('country')} AS country FROM (SELECT DISTINCT * FROM case_panel))
SELECT r.state, r.country, r.raw_rows, d.distinct_rows, r.country_level
FROM (SELECT state, country, count(*) AS raw_rows, bool_or(country_level) AS country_level FROM raw GROUP BY ALL) r
JOIN (SELECT state, country, count(*) AS distinct_rows FROM dist GROUP BY ALL) d USING (state, country)
"""

STATE_TRENDS_SQL = f"WITH {_PANEL_CTES} SELECT state, country, slope FROM trend"

MONTHLY_STATE_TRENDS_SQL = f"WITH {_PANEL_CTES} SELECT month_start, month, state, country, days, slope FROM mtrend"

TOP_TRENDS_SQL = f"WITH {_PANEL_CTES} SELECT rank, state, country, slope FROM top"

TOP_TRENDS_PER_MONTH_SQL = f"WITH {_PANEL_CTES} SELECT month_start, month, rank, state, country, slope FROM mtop"

TOP_TRENDS_WITH_CONTINENT_SQL = f"WITH {_PANEL_CTES} SELECT * FROM top_continent"

CONTINENT_DAILY_TOTALS_SQL = f"WITH {_PANEL_CTES} SELECT continent, day, total, areas FROM ctotals"

COUNTRY_DAILY_TOTALS_SQL = f"""
WITH {_PANEL_CTES}
SELECT country, day, CAST(sum(daily) AS BIGINT) AS total, count(*) AS areas FROM daily GROUP BY ALL
"""

CONTINENT_WEEKLY_STATS_SQL = (f"WITH {_PANEL_CTES}, src AS (SELECT continent, day, total AS v FROM ctotals) "
                              + _weekly("src", "continent", "truncated"))

CONTINENT_WEEKLY_STATS_EXACT_SQL = (f"WITH {_PANEL_CTES}, src AS (SELECT continent, day, total AS v FROM ctotals) "
                                    + _weekly("src", "continent", "exact"))

CONTINENT_WEEKLY_STATS_ALL_AREAS_SQL = (
    f"WITH {_PANEL_CTES}, src AS (SELECT r.continent, d.day, CAST(sum(d.daily) AS BIGINT) AS v "
    "FROM daily d JOIN regions r USING (country) GROUP BY ALL) " + _weekly("src", "continent", "truncated"))

STATE_WEEKLY_STATS_SQL = (f"WITH {_PANEL_CTES}, src AS (SELECT state, country, day, daily AS v FROM daily) "
                          + _weekly("src", "state, country", "exact"))

UNMATCHED_PANEL_COUNTRIES_SQL = f"""
WITH regions AS ({LOAD_REGIONS_SQL}),
keyed AS (SELECT {_norm('country')} AS country, {_state_key()} AS state FROM case_panel)
SELECT country, count(DISTINCT state) AS areas, count(*) AS rows
FROM keyed WHERE country NOT IN (SELECT country FROM regions) GROUP BY country
"""

TOPIC_DELIVERY_AUDIT_SQL = """
WITH counts AS (
  SELECT topic, partition, count(*) AS messages, count(DISTINCT "offset") AS distinct_offsets,
         min("offset") AS min_offset, max("offset") AS max_offset,
         count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
  FROM topic_messages GROUP BY ALL),
offsets AS (SELECT topic, partition, "offset", max("timestamp") AS ts FROM topic_messages GROUP BY ALL),
running AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, partition ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM offsets),
late AS (SELECT topic, partition, count(*) FILTER (WHERE ts < before) AS late FROM running GROUP BY ALL)
SELECT topic, partition, messages, distinct_offsets, messages - distinct_offsets AS redelivered,
       min_offset, max_offset, max_offset - min_offset + 1 - distinct_offsets AS gaps, late,
       null_keys, null_values
FROM counts JOIN late USING (topic, partition)
"""

RELAY_TOPIC_TO_STORE_SQL = """
SELECT DISTINCT topic || ':' || CAST(partition AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS row_key,
       'c' AS family, 'pCol' AS qualifier, value
FROM topic_messages WHERE topic = 'hbase1' AND value IS NOT NULL
"""


def _lloyd_ctes(rounds: int = 10, k: int = 4) -> str:
    """Seeds and ``rounds`` unrolled Lloyd updates over the monthly top 50 (mtop)."""
    parts = [f"""
cnt AS (SELECT month_start, max(rank) AS n FROM mtop GROUP BY month_start),
c0 AS MATERIALIZED (
  SELECT p.month_start, p.month, CAST(j.cluster AS INTEGER) AS cluster, p.slope AS centroid
  FROM cnt JOIN (SELECT range AS cluster FROM range({k})) j ON true
  JOIN mtop p ON p.month_start = cnt.month_start AND p.rank = 1 + (j.cluster * (cnt.n - 1)) // {k - 1})"""]
    for r in range(rounds + 1):
        parts.append(f"""
a{r} AS MATERIALIZED (
  SELECT month_start, month, state, country, slope, cluster, centroid, abs(slope - centroid) AS distance FROM (
    SELECT p.month_start, p.month, p.state, p.country, p.slope, c.cluster, c.centroid,
           row_number() OVER (PARTITION BY p.month_start, p.state, p.country
                              ORDER BY abs(p.slope - c.centroid), c.cluster) AS rn
    FROM mtop p JOIN c{r} c ON c.month_start = p.month_start) WHERE rn = 1)""")
        if r < rounds:
            parts.append(f"""
c{r + 1} AS MATERIALIZED (
  SELECT c.month_start, c.month, c.cluster, coalesce(avg(a.slope), c.centroid) AS centroid
  FROM c{r} c LEFT JOIN a{r} a ON a.month_start = c.month_start AND a.cluster = c.cluster
  GROUP BY c.month_start, c.month, c.cluster, c.centroid)""")
    return ",".join(parts)


TREND_CLUSTER_SEEDS_SQL = f"WITH {_PANEL_CTES}, {_lloyd_ctes(0)} SELECT month_start, month, cluster, centroid FROM c0"

MONTHLY_TREND_CLUSTERS_SQL = (f"WITH {_PANEL_CTES}, {_lloyd_ctes()} "
                              "SELECT month_start, month, state, country, cluster FROM a10")

TREND_CLUSTER_CENTROIDS_SQL = f"""
WITH {_PANEL_CTES}, {_lloyd_ctes()}
SELECT c.month_start, c.month, c.cluster, c.centroid, count(a.state) AS size
FROM c10 c LEFT JOIN a10 a ON a.month_start = c.month_start AND a.cluster = c.cluster
GROUP BY c.month_start, c.month, c.cluster, c.centroid
"""

COUNTER_FEED_GAPS_SQL = f"""
WITH {_FEED_CTES},
marked AS (
  SELECT l.area, l.day, (n.day IS NULL) AS before_gap
  FROM latest l LEFT JOIN latest n ON n.area = l.area AND n.day = l.day + 1)
SELECT area, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       CAST(max(day) - min(day) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(count(*) FILTER (WHERE before_gap) - 1 AS BIGINT) AS gaps
FROM marked GROUP BY area
"""

WEEKLY_STATE_TRENDS_SQL = f"""
WITH {_PANEL_CTES},
wdaily AS (
  SELECT *, CAST(date_trunc('week', day) AS DATE) AS week_start,
         pos - min(pos) OVER (PARTITION BY state, country, date_trunc('week', day)) AS x
  FROM daily)
SELECT week_start, 'W' || weekofyear(week_start) AS week, state, country, CAST(count(*) AS INTEGER) AS days,
  CAST(count(*) * sum(CAST(x AS HUGEINT) * daily) - sum(CAST(x AS HUGEINT)) * sum(CAST(daily AS HUGEINT)) AS DOUBLE)
  / CAST(nullif(count(*) * sum(CAST(x AS HUGEINT) * x) - sum(CAST(x AS HUGEINT)) * sum(CAST(x AS HUGEINT)), 0) AS DOUBLE) AS slope
FROM wdaily GROUP BY week_start, state, country
"""

TOP_TRENDS_PER_WEEK_SQL = f"""
SELECT week_start, week, CAST(rank AS INTEGER) AS rank, state, country, slope FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY slope DESC, state, country) AS rank
  FROM ({WEEKLY_STATE_TRENDS_SQL}) WHERE slope IS NOT NULL) WHERE rank <= 50
"""

COUNTRY_DOUBLING_TIMES_SQL = f"""
WITH {_PANEL_CTES},
totals AS (SELECT country, day, CAST(sum(cumulative) AS BIGINT) AS cumulative FROM cum GROUP BY ALL)
SELECT t.country, t.day, t.cumulative, CAST(t.day - max(e.day) AS INTEGER) AS doubling_days
FROM totals t LEFT JOIN totals e ON e.country = t.country AND e.day < t.day AND 2 * e.cumulative <= t.cumulative
WHERE t.cumulative > 0 GROUP BY t.country, t.day, t.cumulative
"""

WEEKLY_SITUATION_REPORT_SQL = f"""
WITH {_PANEL_CTES},
named AS (
  SELECT 'world' AS level, 'world' AS name, day, daily FROM daily
  UNION ALL SELECT 'country', country, day, daily FROM daily
  UNION ALL SELECT 'continent', continent, day, daily FROM daily JOIN regions USING (country)),
weeks AS (SELECT level, name, CAST(date_trunc('week', day) AS DATE) AS week_start, CAST(sum(daily) AS BIGINT) AS new_cases
          FROM named GROUP BY ALL)
SELECT w.level, w.name, w.week_start, 'W' || weekofyear(w.week_start) AS week, w.new_cases,
       CAST((SELECT sum(e.new_cases) FROM weeks e
             WHERE e.level = w.level AND e.name = w.name AND e.week_start <= w.week_start) AS BIGINT) AS total_cases,
       (w.new_cases - p.new_cases) / nullif(p.new_cases, 0) AS change
FROM weeks w LEFT JOIN weeks p ON p.level = w.level AND p.name = w.name AND p.week_start = w.week_start - 7
"""

WEEKLY_OUTBREAK_INDICATORS_SQL = f"""
WITH {_FEED_CTES},
full_rows AS (
  SELECT stato AS area, {_DAY} AS day, received_at, {_int_or_zero('dimessi_guariti')} AS healed,
         {_int_or_zero('tamponi')} AS swabs, {_int_or_zero('totale_casi')} AS cases,
         {_int_or_zero('deceduti')} AS deaths, {_int_or_zero('ricoverati')} AS hospital FROM feed),
last_rows AS (
  SELECT *, CAST(date_trunc('week', day) AS DATE) AS week_start FROM full_rows WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY area, date_trunc('week', day)
    ORDER BY day DESC, received_at DESC, healed DESC, swabs DESC, cases DESC, deaths DESC, hospital DESC) = 1),
new AS (
  SELECT l.*, l.cases - coalesce(p.cases, 0) AS new_cases, l.deaths - coalesce(p.deaths, 0) AS new_deaths,
         l.healed - coalesce(p.healed, 0) AS new_healed, l.swabs - coalesce(p.swabs, 0) AS new_swabs
  FROM last_rows l ASOF LEFT JOIN last_rows p ON p.area = l.area AND l.week_start > p.week_start)
SELECT area, week_start, 'W' || weekofyear(week_start) AS week, new_cases, new_deaths, new_healed, new_swabs,
       CASE WHEN new_swabs > 0 THEN new_cases / new_swabs END AS positivity, cases - deaths - healed AS active, hospital
FROM new
"""

FIRST_VS_FINAL_WEEKLY_MEANS_SQL = f"""
WITH {_FEED_CTES},
final AS ({WEEKLY_COUNTER_MEANS_SQL}),
known AS (
  SELECT f.area, f.week_start, l.day, l.healed, l.swabs
  FROM final f JOIN loaded l ON l.area = f.area AND l.day BETWEEN f.week_start - 1 AND f.week_start + 6
   AND l.received_at < CAST(f.week_start + 7 AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY f.area, f.week_start, l.day
                             ORDER BY l.received_at DESC, l.healed DESC, l.swabs DESC) = 1),
first AS (
  SELECT k.area, k.week_start, avg(k.healed - coalesce(p.healed, 0)) AS healed,
         avg(k.swabs - coalesce(p.swabs, 0)) AS swabs, count(*) AS days
  FROM known k LEFT JOIN known p ON p.area = k.area AND p.week_start = k.week_start AND p.day = k.day - 1
  WHERE k.day >= k.week_start GROUP BY ALL)
SELECT area, week_start, f.week, i.healed AS first_healed, i.swabs AS first_swabs, coalesce(i.days, 0) AS first_days,
       f.healed AS final_healed, f.swabs AS final_swabs, f.days AS final_days
FROM final f LEFT JOIN first i USING (area, week_start)
"""

_COUNTRY_TOTALS = f"{_PANEL_CTES}, totals AS (SELECT country, day, pos, CAST(sum(daily) AS BIGINT) AS total FROM daily GROUP BY ALL)"

COUNTRY_GROWTH_PHASES_SQL = f"""
WITH {_COUNTRY_TOTALS},
weeks AS (SELECT t.country, t.day, t.total, CAST(sum(e.total) AS BIGINT) AS cases
          FROM totals t JOIN totals e ON e.country = t.country AND e.day BETWEEN t.day - 6 AND t.day GROUP BY ALL),
rising AS (SELECT w.*, b.cases AS before FROM weeks w JOIN weeks b ON b.country = w.country AND b.day = w.day - 7
           WHERE w.cases > b.cases AND b.day >= (SELECT min(day) + 6 FROM totals)),
firsts AS (SELECT * FROM rising r WHERE NOT EXISTS (SELECT 1 FROM rising b WHERE b.country = r.country AND b.day = r.day - 1)),
runs AS (SELECT r.*, (SELECT max(f.day) FROM firsts f WHERE f.country = r.country AND f.day <= r.day) AS start_day FROM rising r)
SELECT country, start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days, CAST(sum(total) AS BIGINT) AS new_cases,
       arg_min(before, day) AS level_before, max(cases) AS peak,
       min(day) FILTER (cases = top) AS peak_day, max(day) = (SELECT max(day) FROM totals) AS ongoing
FROM (SELECT *, max(cases) OVER (PARTITION BY country, start_day) AS top FROM runs) GROUP BY country, start_day
"""

WEEKLY_CASE_FORECAST_SQL = f"""
WITH {_COUNTRY_TOTALS},
starts AS (SELECT DISTINCT CAST(day + 1 AS DATE) AS week_start FROM totals WHERE isodow(day + 1) = 1
           AND day + 1 >= (SELECT min(day) + 14 FROM totals)),
fits AS (SELECT country, week_start, regr_slope(total, day - week_start) AS b, regr_intercept(total, day - week_start) AS a,
                CAST(sum(total) FILTER (day >= week_start - 7) AS BIGINT) AS last_week
         FROM totals JOIN starts ON day BETWEEN week_start - 14 AND week_start - 1 GROUP BY ALL)
SELECT country, week_start, 'W' || weekofyear(week_start) AS week,
       (SELECT sum(greatest(a + b * x, 0)) FROM range(7) d(x)) AS forecast, last_week,
       (SELECT CAST(sum(total) AS BIGINT) FROM totals t
        WHERE t.country = f.country AND t.day BETWEEN f.week_start AND f.week_start + 6) AS actual
FROM fits f
"""

SETTLED_TREND_RANKING_SQL = f"""
WITH {_PANEL_CTES},
least AS (SELECT state, country, pos, cumulative,
                 min(cumulative) OVER (PARTITION BY state, country ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS settled
          FROM cum),
steps AS (SELECT state, country, pos, settled - lag(settled, 1, 0) OVER area AS step,
                 greatest(lag(cumulative) OVER area - cumulative, 0) AS fall
          FROM least WINDOW area AS (PARTITION BY state, country ORDER BY pos)),
settled AS (SELECT state, country, CAST(coalesce(sum(fall), 0) AS BIGINT) AS withdrawn,
                   CAST(count(*) * sum(pos::HUGEINT * step) - sum(pos) * sum(step) AS DOUBLE)
                   / CAST(count(*) * sum(pos * pos) - sum(pos) * sum(pos) AS DOUBLE) AS settled_slope
            FROM steps GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (ORDER BY slope DESC, state, country) AS rank,
                  row_number() OVER (ORDER BY settled_slope DESC, state, country) AS settled_rank
           FROM trend JOIN settled USING (state, country))
SELECT state, country, rank, settled_rank, slope, settled_slope, withdrawn FROM ranked WHERE rank <= 100 OR settled_rank <= 100
"""

NEARBY_OUTBREAKS_SQL = f"""
WITH distinct_rows AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM case_panel)),
long AS (UNPIVOT distinct_rows ON COLUMNS('^d_') INTO NAME label VALUE cumulative),
steps AS (SELECT id, label, greatest(cumulative - lag(cumulative) OVER (PARTITION BY id ORDER BY label), 0) AS step FROM long),
recent AS (SELECT id, sum(step) AS cases FROM steps
           WHERE label IN (SELECT DISTINCT label FROM long ORDER BY label DESC LIMIT 14) GROUP BY id),
sites AS (SELECT {_state_key()} AS state, {_norm('country')} AS country, lat, lon, CAST(sum(cases) AS BIGINT) AS own_cases
          FROM distinct_rows JOIN recent USING (id)
          WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0) GROUP BY ALL),
pairs AS (SELECT s.*, o.own_cases AS other FROM sites s LEFT JOIN sites o
          ON (s.state, s.country, s.lat, s.lon) <> (o.state, o.country, o.lat, o.lon)
          AND 12742 * asin(sqrt(least(1, pow(sin(radians(o.lat - s.lat) / 2), 2)
              + cos(radians(s.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - s.lon) / 2), 2)))) <= 200)
SELECT state, country, lat, lon, own_cases, count(other) AS nearby_sites, CAST(coalesce(sum(other), 0) AS BIGINT) AS nearby_cases
FROM pairs GROUP BY ALL
"""

WEEKLY_MEANS_REVISIONS_SQL = f"""
WITH {_FEED_CTES},
runs AS (SELECT unnest(generate_series(date_trunc('week', min(received_at)::TIMESTAMP) + INTERVAL 7 DAY,
                                       date_trunc('week', max(received_at)::TIMESTAMP) + INTERVAL 7 DAY, INTERVAL 7 DAY)) AS run
         FROM loaded),
known AS (SELECT run, area, day, arg_max((healed, swabs), (received_at, healed, swabs)) AS best
          FROM runs JOIN loaded ON received_at::TIMESTAMP < run GROUP BY ALL),
steps AS (SELECT k.run, k.area, k.day, k.best[1] - coalesce(p.best[1], 0) AS healed, k.best[2] - coalesce(p.best[2], 0) AS swabs
          FROM known k LEFT JOIN known p ON p.run = k.run AND p.area = k.area AND p.day = k.day - 1),
means AS (SELECT CAST(run AS DATE) AS run, area, CAST(date_trunc('week', day) AS DATE) AS week_start, 'W' || weekofyear(day) AS week,
                 avg(healed) AS healed, avg(swabs) AS swabs, count(*) AS days FROM steps GROUP BY ALL)
SELECT m.run, m.area, m.week_start, m.week, CASE WHEN b.run IS NULL THEN 'new' ELSE 'changed' END AS change, m.healed, m.swabs, m.days
FROM means m LEFT JOIN means b ON b.area = m.area AND b.week_start = m.week_start AND b.run = m.run - 7
WHERE b.run IS NULL OR (b.healed, b.swabs, b.days) <> (m.healed, m.swabs, m.days)
"""

ARCHIVE_AND_REPLAY_TOPICS_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM topic_messages
"""
