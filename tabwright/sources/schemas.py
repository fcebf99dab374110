"""Input table schemas. Explicit schemas skip inference and catch unexpected input."""

TERRAIN_MEASURES = (
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
)
COVER_FEATURES = (
    *TERRAIN_MEASURES,
    *(f"wilderness_area{number}" for number in range(1, 5)),
    *(f"soil_type{number}" for number in range(1, 41)),
)
TUMOUR_MEASURES = (
    "mean_radius",
    "mean_texture",
    "mean_perimeter",
    "mean_area",
    "mean_smoothness",
)
PENGUIN_MEASURES = (
    "bill_length_mm",
    "bill_depth_mm",
    "flipper_length_mm",
    "body_mass_g",
)


def build_columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    """Build a DDL fragment that declares each column in ``names`` as ``data_type``."""
    return ", ".join(f"{name} {data_type}" for name in names)


APP_EVENTS = """
    user_pseudo_id string,
    event_timestamp bigint,
    event_name string,
    geo struct<country: string>,
    device struct<operating_system: string, language: string>,
    shard_date string
"""

WEB_SESSIONS = """
    fullvisitorid string,
    visitid bigint,
    visit_date string,
    channelgrouping string,
    totals struct<
        newvisits: bigint, transactions: bigint, bounces: bigint,
        timeonsite: bigint, pageviews: bigint
    >,
    trafficsource struct<source: string, medium: string>,
    device struct<devicecategory: string>,
    geonetwork struct<country: string>,
    hits array<struct<
        ecommerceaction: struct<action_type: string>,
        product: array<struct<
            v2productname: string, v2productcategory: string,
            productquantity: bigint, localproductrevenue: bigint
        >>
    >>
"""

SCORING_REQUESTS = "request_id bigint, endpoint string, received_at timestamp, logged_at timestamp, body string"
COVER_CELLS = f"id bigint, {build_columns_ddl(COVER_FEATURES, 'int')}, cover_type int"
TUMOUR_SAMPLES = (
    f"sample_id bigint, {build_columns_ddl(TUMOUR_MEASURES, 'double')}, diagnosis int"
)
PENGUIN_RECORDS = (
    f"record_id bigint, species string, island string, {build_columns_ddl(PENGUIN_MEASURES, 'double')}, "
    "sex string, survey_year int"
)
TEXT_LINES = "line_id bigint, line_text string"
NAMED_FILE_LINES = "line_id bigint, file_name string, line_text string"
IMAGE_FILES = "uri string, file_bytes binary"
TRIAL_LOGS = "trial_id bigint, study_id bigint, params_json string, history_json string"
MODEL_WEIGHTS = (
    "weight_id bigint, model_name string, class_index int, feature string, category string, "
    "weight double"
)

TABLES = {
    "app_events": APP_EVENTS,
    "web_sessions": WEB_SESSIONS,
    "scoring_requests": SCORING_REQUESTS,
    "cover_cells": COVER_CELLS,
    "tumour_samples": TUMOUR_SAMPLES,
    "penguin_records": PENGUIN_RECORDS,
    "fuel_lines": TEXT_LINES,
    "wholesale_lines": NAMED_FILE_LINES,
    "image_manifest": TEXT_LINES,
    "image_files": IMAGE_FILES,
    "trial_logs": TRIAL_LOGS,
    "model_weights": MODEL_WEIGHTS,
}
