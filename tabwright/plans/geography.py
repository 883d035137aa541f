"""Peer groups and families of institutions: nearest neighbours, clusters, links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.io import read_table
from tabwright.operators.graph import components_by_shared_keys
from tabwright.operators.neighbours import nearest_neighbours
from tabwright.plans.charges import ACADEMIC_YEARS, CURRENT_CHARGES_CTE, TUITION_COLUMNS
from tabwright.plans.current import current_charges, current_directory
from tabwright.plans.directory import current_name_keys

PUBLIC = 1


def build_nearest_public_peers(institutions: DataFrame, k: int = 5) -> DataFrame:
    """Each public institution's k nearest public institutions by haversine distance."""
    cur = current_directory(institutions.select("UNITID", "CONTROL", "LATITUDE", "LONGITUD",
                                                "survey_year", "loaded_at"))
    pts = cur.where((F.col("CONTROL") == PUBLIC) & F.col("LATITUDE").isNotNull()
                    & F.col("LONGITUD").isNotNull())
    out = nearest_neighbours(pts, k, id_col="UNITID", lat_col="LATITUDE", lon_col="LONGITUD")
    return out.select("UNITID", F.col("rank").cast("int").alias("peer_rank"),
                      "peer_UNITID", "distance_km").withColumnRenamed("peer_UNITID", "peer_unitid")


def nearest_public_peers_query(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest public peers of every public institution."""
    return build_nearest_public_peers(read_table(spark, root, "institutions"))


def build_peer_tuition_gap(peers: DataFrame, charges: DataFrame) -> DataFrame:
    """Each institution's tuition beside the mean of its own peers, per academic year.

    ``peers`` holds (UNITID, peer_unitid).  Peers' tuitions are summed up per institution
    for all years at once, so the cost rows meet the pairs in a single join.
    """
    cur = current_charges(charges.select("UNITID", "loaded_at", *TUITION_COLUMNS)).drop("loaded_at")
    means = (peers.select("UNITID", "peer_unitid")
             .join(cur.withColumnRenamed("UNITID", "peer_unitid"), "peer_unitid", "left").groupBy("UNITID")
             .agg(*(f(c).alias(f"{name}_{c}") for c in TUITION_COLUMNS for f, name in ((F.count, "n"), (F.avg, "mean")))))
    years = F.array(*(F.struct(F.lit(year).alias("year"), F.col(c).alias("tuition"), F.col(f"n_{c}").alias("peers_reporting"),
                               F.col(f"mean_{c}").alias("peer_mean"), (F.col(c) - F.col(f"mean_{c}")).alias("gap"))
                      for year, c in zip(ACADEMIC_YEARS, TUITION_COLUMNS)))
    return means.join(cur, "UNITID", "left").select("UNITID", F.inline(years))


def public_peer_tuition_gap_query(spark: SparkSession, root: str) -> DataFrame:
    """Tuition of every public institution against its five nearest public peers."""
    return build_peer_tuition_gap(nearest_public_peers_query(spark, root), read_table(spark, root, "charges"))


def build_families(institutions: DataFrame) -> DataFrame:
    """Families of current institutions linked by a shared web host or name key."""
    keys = current_name_keys(institutions)
    members = (keys.select("UNITID", F.concat(F.lit("n:"), "name_key").alias("key"))
               .unionByName(keys.where(F.col("host").isNotNull() & (F.col("host") != ""))
                            .select("UNITID", F.concat(F.lit("h:"), "host").alias("key"))))
    comp = components_by_shared_keys(members, node="UNITID", key="key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return (comp.join(sizes, "component")
            .select("UNITID", F.col("component").alias("family_id"), "family_size"))


def institution_families_query(spark: SparkSession, root: str) -> DataFrame:
    """Family id (smallest member UNITID) and size for every current institution."""
    return build_families(read_table(spark, root, "institutions"))


def build_geo_clusters(institutions: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Regional clusters of current institutions by k-means on the unit sphere.

    Coordinates become 3-D unit vectors, so distances respect the globe and
    longitudes near the date line stay close.  Spark ML's k-means runs
    distributed (k-means|| initialisation); each institution gets its
    cluster, the cluster's size and the centre projected back to degrees.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    cur = current_directory(institutions.select("UNITID", "STABBR", "LATITUDE", "LONGITUD",
                                                "survey_year", "loaded_at"))
    pts = cur.where(F.col("LATITUDE").isNotNull() & F.col("LONGITUD").isNotNull())
    phi, lam = F.radians("LATITUDE"), F.radians("LONGITUD")
    xyz = pts.select("UNITID", (F.cos(phi) * F.cos(lam)).alias("x"),
                     (F.cos(phi) * F.sin(lam)).alias("y"), F.sin(phi).alias("z"))
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).select("UNITID", F.col("cluster").cast("int").alias("cluster"),
                                           "x", "y", "z")
    centres = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.avg("x").alias("cx"),
        F.avg("y").alias("cy"), F.avg("z").alias("cz"))
    centres = centres.select(
        "cluster", "cluster_size",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_lat"),
        F.degrees(F.atan2("cy", "cx")).alias("center_lon"))
    return assigned.select("UNITID", "cluster").join(centres, "cluster").select(
        "UNITID", "cluster", "cluster_size", "center_lat", "center_lon")


def institution_geo_clusters_query(spark: SparkSession, root: str) -> DataFrame:
    """Regional clusters of current institutions, for peer analysis."""
    return build_geo_clusters(read_table(spark, root, "institutions"))


# DuckDB statement of the exact nearest public peers (all pairs; fine for test sizes).
NEAREST_PUBLIC_PEERS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY UNITID ORDER BY loaded_at DESC) AS rn
    FROM institutions WHERE survey_year = 2024) WHERE rn = 1),
p AS (SELECT UNITID, LATITUDE AS lat, LONGITUD AS lon FROM cur
      WHERE CONTROL = 1 AND LATITUDE IS NOT NULL AND LONGITUD IS NOT NULL),
d AS (
  SELECT a.UNITID, b.UNITID AS peer_unitid,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat))
             * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km
  FROM p a JOIN p b ON a.UNITID <> b.UNITID),
r AS (SELECT *, row_number() OVER (PARTITION BY UNITID ORDER BY distance_km, peer_unitid) AS peer_rank
      FROM d)
SELECT UNITID, CAST(peer_rank AS INTEGER) AS peer_rank, peer_unitid, distance_km
FROM r WHERE peer_rank <= 5
"""

PUBLIC_PEER_TUITION_GAP_SQL = "WITH " + CURRENT_CHARGES_CTE + f""",
n AS ({NEAREST_PUBLIC_PEERS_SQL}),
t AS (
  UNPIVOT (SELECT UNITID, {", ".join(f"CHG2AY{i} AS '{year}'" for i, year in enumerate(ACADEMIC_YEARS))} FROM cc)
  ON COLUMNS(* EXCLUDE UNITID) INTO NAME year VALUE tuition),
y AS (SELECT DISTINCT n.UNITID, year FROM n, (VALUES {", ".join(f"('{year}')" for year in ACADEMIC_YEARS)}) v(year)),
m AS (SELECT n.UNITID, t.year, count(*) AS peers_reporting, avg(tuition) AS peer_mean
      FROM n JOIN t ON n.peer_unitid = t.UNITID GROUP BY ALL)
SELECT y.UNITID, y.year, t.tuition, coalesce(peers_reporting, 0) AS peers_reporting, peer_mean, t.tuition - peer_mean AS gap
FROM y LEFT JOIN t ON y.UNITID = t.UNITID AND y.year = t.year LEFT JOIN m ON y.UNITID = m.UNITID AND y.year = m.year
"""
