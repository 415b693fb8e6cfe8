"""The declared schemas of the input tables, as DDL."""

VERTEX = "STRUCT<path_no: INT, x: DOUBLE, y: DOUBLE, seg_type: STRING>"
MEASURED_VERTEX = (
    "STRUCT<path_no: INT, x: DOUBLE, y: DOUBLE, m: DOUBLE, seg_type: STRING>"
)

_VALIDITY_FIELDS = "from_date TIMESTAMP_NTZ, to_date TIMESTAMP_NTZ"

_ROUTE_SCHEMA = f"""
    objectid BIGINT, route_id STRING, dot_id STRING, county_order STRING, county STRING,
    direction STRING, roadway_type INT, signing STRING, route_number STRING, route_suffix STRING,
    route_qualifier INT, parkway_flag STRING, roadway_feature INT, {_VALIDITY_FIELDS},
    edited_by STRING, edited_date TIMESTAMP_NTZ, shape ARRAY<{MEASURED_VERTEX}>"""

SCHEMAS = {
    "milepoint": _ROUTE_SCHEMA,
    "centerline": f"objectid BIGINT, {_VALIDITY_FIELDS}, shape ARRAY<{VERTEX}>",
    "calibration_point": f"""
        objectid BIGINT, route_id STRING, x DOUBLE, y DOUBLE, measure DOUBLE, {_VALIDITY_FIELDS}""",
    "route_event": f"""
        objectid BIGINT, layer STRING, route_id STRING, from_measure DOUBLE, to_measure DOUBLE,
        event_value INT, {_VALIDITY_FIELDS}""",
    "milepoint_edit": f"""
        edit_id BIGINT, version_name STRING, edit_op STRING, {_ROUTE_SCHEMA}, received_at TIMESTAMP_NTZ""",
    "edit_job": "job_id STRING, owned_by STRING, started_date TIMESTAMP_NTZ, version_choice STRING",
    "db_version": """
        version_name STRING, parent_name STRING, created_at TIMESTAMP_NTZ, approved BOOLEAN""",
    "reviewer_session": "sessionid BIGINT, username STRING, sessionname STRING",
    "review_record": """
        record_id BIGINT, sessionid BIGINT, version_name STRING, rule_id STRING,
        origin_table STRING, orig_objectid BIGINT, route_id STRING, severity INT,
        review_status STRING, created_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ, notes STRING""",
    "domain_value": "field_name STRING, code STRING, description STRING",
    "check_rule": """
        check_id BIGINT, catalog_name STRING, rule_id STRING, check_kind STRING,
        check_title STRING, origin_table STRING, where_clause STRING, threshold DOUBLE,
        severity INT""",
}

# Tables that store their own geometry. Any other origin_table value refers to an event layer.
FEATURE_TABLES = ("milepoint", "centerline", "calibration_point")
