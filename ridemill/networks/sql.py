"""DuckDB reference queries that tests use to cross-check the network analyses on small data."""

from ridemill.functions.sql import month, percentile, seconds_between_sql
from ridemill.plans.sql import KNOWN_ZONES_SQL, RAW_TRIPS_SQL

_KNOWN_ZONE_IDS_SQL = f"(SELECT locationid FROM ({KNOWN_ZONES_SQL}))"

INTERZONE_TRIPS_SQL = f"""
SELECT *, pulocationid AS src, dolocationid AS dst FROM ({RAW_TRIPS_SQL})
WHERE src <> dst AND src IN {_KNOWN_ZONE_IDS_SQL} AND dst IN {_KNOWN_ZONE_IDS_SQL}
"""

ZONE_PAGERANK_SQL = f"""
WITH RECURSIVE edges AS (
    SELECT service_type, {month("pickup_datetime")} AS pickup_month, src, dst, count(*) AS weight
    FROM ({INTERZONE_TRIPS_SQL}) WHERE pickup_datetime IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY service_type, pickup_month, src) AS share
    FROM edges
), nodes AS (
    SELECT service_type, pickup_month, node, NOT bool_or(node = src) AS is_sink,
        count(*) OVER (PARTITION BY service_type, pickup_month) AS size
    FROM (SELECT *, unnest([src, dst]) AS node FROM edges) GROUP BY 1, 2, 3
), ranks AS (
    SELECT *, 0 AS iteration, 1 / size AS score FROM nodes
    UNION ALL
    SELECT service_type, pickup_month, node, is_sink, size, iteration + 1,
        0.15::DOUBLE / size + 0.85 * (
            coalesce(inflow, 0)
            + sum(if(is_sink, score, 0)) OVER (PARTITION BY service_type, pickup_month) / size)
    FROM ranks LEFT JOIN (
        SELECT service_type, pickup_month, dst AS node, sum(score * share) AS inflow
        FROM (SELECT *, node AS src FROM ranks) JOIN shares USING (service_type, pickup_month, src)
        GROUP BY 1, 2, 3
    ) USING (service_type, pickup_month, node)
    WHERE iteration < 20
)
SELECT service_type, pickup_month, node AS locationid, score FROM ranks WHERE iteration = 20
"""

FASTEST_PATHS_SQL = f"""
WITH RECURSIVE edges AS (
    SELECT src, dst, {percentile(seconds_between_sql(), 50)} AS length
    FROM ({INTERZONE_TRIPS_SQL}) WHERE {seconds_between_sql()} BETWEEN 60 AND 10800
    GROUP BY ALL HAVING count(*) >= 3
), paths(src, dst, cost) USING KEY (src, dst) AS (
    SELECT src, dst, [length, 1] FROM edges
    UNION ALL
    SELECT longer.* FROM (
        SELECT paths.src, edges.dst, min([cost[1] + length, cost[2] + 1]) AS cost
        FROM paths JOIN edges ON edges.src = paths.dst GROUP BY ALL
    ) AS longer
    LEFT JOIN recurring.paths AS best USING (src, dst)
    WHERE best.cost IS NULL OR longer.cost < best.cost
)
SELECT src AS from_locationid, dst AS to_locationid, cost[1] AS path_seconds,
    cost[2]::INTEGER AS hops, length AS direct_seconds
FROM paths LEFT JOIN edges USING (src, dst) WHERE src <> dst
"""

IMPUTED_ROUTE_COUNTS_SQL = f"""
WITH RECURSIVE trips AS (
    SELECT if(pulocationid IN {_KNOWN_ZONE_IDS_SQL}, pulocationid, NULL) AS src,
        if(dolocationid IN {_KNOWN_ZONE_IDS_SQL}, dolocationid, NULL) AS dst
    FROM fhv_trips
), routes AS (
    SELECT src, dst, count(*) AS observed FROM trips
    WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL
), estimates AS (
    SELECT *,
        (SELECT count(*) FROM trips WHERE trips.src = routes.src AND trips.dst IS NULL) AS leaving,
        (SELECT count(*) FROM trips WHERE trips.dst = routes.dst AND trips.src IS NULL) AS arriving,
        0 AS iteration, observed::DOUBLE AS estimate
    FROM routes
    UNION ALL
    SELECT src, dst, observed, leaving, arriving, iteration + 1,
        observed + leaving * estimate / sum(estimate) OVER (PARTITION BY src)
            + arriving * estimate / sum(estimate) OVER (PARTITION BY dst)
    FROM estimates WHERE iteration < 10
)
SELECT src AS pulocationid, dst AS dolocationid, observed AS observed_trips,
    estimate AS estimated_trips
FROM estimates WHERE iteration = 10
"""

AFFILIATION_GROUPS_SQL = """
WITH RECURSIVE trips AS (
    SELECT nullif(regexp_extract(upper(trim(dispatching_base_num, ' ')), '^B[0-9]{5}$'), '')
            AS sender,
        nullif(regexp_extract(upper(trim(affiliated_base_number, ' ')), '^B[0-9]{5}$'), '') AS owner
    FROM fhv_trips
), links(base, other) AS (
    SELECT sender, owner FROM trips UNION SELECT owner, sender FROM trips
), reached(base, origin) AS (
    SELECT base, base FROM links WHERE base IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links USING (base) WHERE other > origin
), bases AS (
    SELECT base, min(origin) AS group_base, (SELECT count(*) FROM trips WHERE sender = base) AS sent
    FROM reached GROUP BY base
)
SELECT base, group_base, count(*) OVER network AS group_size, sent AS trips,
    sum(sent) OVER network::BIGINT AS group_trips
FROM bases WINDOW network AS (PARTITION BY group_base)
"""
