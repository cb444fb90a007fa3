"""Column lists and declared types shared by every job.

The geometry type is a plain struct so that every engine that reads the
written Parquet files can see it: ``kind`` is the upper-case WKT keyword,
``srid`` the coordinate system (4326 for longitude/latitude degrees, 27700
for national-grid metres) and ``parts`` one vertex list per point, line,
line part or polygon ring.
"""

from __future__ import annotations

WGS84 = 4326
BNG = 27700

GEOMETRY_DDL = "struct<kind:string,srid:int,parts:array<array<struct<x:double,y:double>>>>"

# The 13 annual-average-daily-flow columns of a count record, in table order.
FLOW_COLUMNS = [
    "pedal_cycles",
    "two_wheeled_motor_vehicles",
    "cars_and_taxis",
    "buses_and_coaches",
    "lgvs",
    "hgvs_2_rigid_axle",
    "hgvs_3_rigid_axle",
    "hgvs_4_or_more_rigid_axle",
    "hgvs_3_or_4_articulated_axle",
    "hgvs_5_articulated_axle",
    "hgvs_6_articulated_axle",
    "all_hgvs",
    "all_motor_vehicles",
]

# Count record columns before the flows, in table order, with their raw types.
COUNT_BASE_COLUMNS = [
    ("count_point_id", "string"),
    ("year", "bigint"),
    ("region_id", "bigint"),
    ("region_name", "string"),
    ("local_authority_id", "bigint"),
    ("local_authority_name", "string"),
    ("road_name", "string"),
    ("road_category", "string"),
    ("road_type", "string"),
    ("start_junction_road_name", "string"),
    ("end_junction_road_name", "string"),
    ("easting", "double"),
    ("northing", "double"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("link_length_km", "double"),
    ("estimation_method", "string"),
    ("estimation_method_detailed", "string"),
]

# Numeric fields of a count record that ingest coerces from raw JSON text.
COUNT_NUMERIC_FIELDS = [
    "year",
    "region_id",
    "local_authority_id",
    "easting",
    "northing",
    "latitude",
    "longitude",
    "link_length_km",
] + FLOW_COLUMNS

# Numeric fields that become whole numbers after coercion.
COUNT_INTEGER_FIELDS = ["year", "region_id", "local_authority_id"]

# The raw traffic-count table: record fields, WKT point and load stamp.
COUNT_LOAD_COLUMNS = (
    [name for name, _ in COUNT_BASE_COLUMNS]
    + FLOW_COLUMNS
    + ["geometry", "loaded_at"]
)

# Table schemas as DDL strings, usable without a running session.
COUNT_LOAD_SCHEMA = ", ".join(
    [f"{n} {t}" for n, t in COUNT_BASE_COLUMNS]
    + [f"{n} double" for n in FLOW_COLUMNS]
    + ["geometry string", "loaded_at timestamp"]
)

ROAD_LOAD_SCHEMA = (
    "road_id string, road_name string, road_type string, borough string, length_m double, "
    "geometry string, crs_source string, loaded_at timestamp"
)

ROAD_LINK_SCHEMA = (
    "id string, name_1 string, road_classification string, length double, geometry string"
)

BOUNDARY_SCHEMA = (
    "boundary_id bigint, layer string, name string, srid bigint, geometry string"
)

BOROUGH_AREA_SCHEMA = (
    "borough string, area_km2 double, latitude double, longitude double"
)

COUNT_PAGE_SCHEMA = (
    "fetch_id bigint, run_id bigint, year bigint, page bigint, fetched_at timestamp, "
    "status bigint, body string"
)

TABLE_SCHEMAS = {
    "count_loads": COUNT_LOAD_SCHEMA,
    "road_loads": ROAD_LOAD_SCHEMA,
    "road_links": ROAD_LINK_SCHEMA,
    "boundaries": BOUNDARY_SCHEMA,
    "borough_areas": BOROUGH_AREA_SCHEMA,
    "count_pages": COUNT_PAGE_SCHEMA,
}

# Columns of the staged traffic counts, in order.
STG_COUNT_COLUMNS = (
    [("borough" if n == "local_authority_name" else n) for n, _ in COUNT_BASE_COLUMNS]
    + FLOW_COLUMNS
    + ["geog", "loaded_at"]
)

STG_ROAD_COLUMNS = [
    "road_id",
    "road_name",
    "road_type",
    "borough",
    "length_m",
    "crs_source",
    "geog",
    "latitude",
    "longitude",
    "is_null_geom",
    "is_zero_length",
    "loaded_at",
]

TRAFFIC_SUMMARY_COLUMNS = [
    "borough",
    "year",
    "count_points",
    "total_motor_vehicles",
    "total_cars_and_taxis",
    "total_pedal_cycles",
    "total_buses_and_coaches",
    "total_lgvs",
    "total_hgvs",
    "total_two_wheeled_motor_vehicles",
    "avg_motor_vehicles_per_point",
    "avg_pedal_cycles_per_point",
    "cycle_share_pct",
    "latitude",
    "longitude",
]

ROAD_DENSITY_COLUMNS = [
    "borough",
    "road_type",
    "road_count",
    "total_length_km",
    "area_km2",
    "road_density_km_per_km2",
    "loaded_date",
    "latitude",
    "longitude",
]

NETWORK_SUMMARY_COLUMNS = [
    "borough",
    "road_count",
    "road_type_count",
    "total_road_length_km",
    "latitude",
    "longitude",
]
