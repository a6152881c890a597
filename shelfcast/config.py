"""Default rules, lookup tables and constants of the demand-potential model.

The values below define the model's behaviour; keep them as they are unless
the business rules change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Column names of the raw inputs.
TXN_COLUMNS = (
    "Outlet_ID",
    "Year",
    "Month",
    "Distributor_ID",
    "SKU_ID",
    "Volume_Liters",
    "Total_Bill_Value",
)
TXN_MEASURES = ("Volume_Liters", "Total_Bill_Value")
OUTLET_COLUMNS = ("Outlet_ID", "Outlet_Size", "Cooler_Count", "Outlet_Type")
COORD_COLUMNS = ("Outlet_ID", "Latitude", "Longitude")
SEASON_COLUMNS = ("Distributor_ID", "Year", "Month", "Seasonality_Index")
HOLIDAY_COLUMNS = ("Date", "Holiday_Name", "Holiday_Type")

# Quarantine metadata columns.
REASON_COL = "__reject_reason__"
DATASET_COL = "__source_dataset__"

# Dataset names written into the quarantine.
DS_TRANSACTIONS = "transactions"
DS_OUTLETS = "outlet_master"
DS_COORDINATES = "coordinates"
DS_SEASONALITY = "seasonality"

# Reject reasons.
R_NULL = "null_mandatory_field"
R_COPY = "exact_copy_duplicate"
R_VOLUME = "non_positive_volume"
R_BILL = "non_positive_bill_value"
R_YEAR = "year_out_of_range"
R_MONTH = "month_out_of_range"
R_OUTLET_FORMAT = "bad_outlet_id_format"
R_DIST_FORMAT = "bad_distributor_id_format"
R_ORPHAN_OUTLET = "outlet_id_not_in_master"
R_ORPHAN_DIST = "distributor_not_in_seasonality"
R_DUP_OUTLET = "duplicate_outlet"
R_LAT = "latitude_outside_sri_lanka"
R_LON = "longitude_outside_sri_lanka"
R_SEASON_LABEL = "invalid_seasonality_index"

# Valid ranges of order lines (inclusive).
VOLUME_RANGE = (0.001, 99999.0)
BILL_RANGE = (0.001, 9999999.0)
YEAR_RANGE = (2020, 2025)
MONTH_RANGE = (1, 12)

# ID formats, matched at the start of the value; \d is any Unicode digit.
OUTLET_ID_PATTERN = r"OUT_\d{5}"
DISTRIBUTOR_ID_PATTERN = r"DIST_(W|C|NW|S)_0[0-9]"

# Bounding box of the country, in degrees (inclusive).
LATITUDE_RANGE = (5.9, 9.9)
LONGITUDE_RANGE = (79.5, 82.0)

# Outlet type spellings replaced after stripping and title-casing.
OUTLET_TYPE_ALIASES = {
    "Grocry": "Grocery",
    "Groc": "Grocery",
    "Smmt": "Supermarket",
    "Supermarkt": "Supermarket",
    "Super Market": "Supermarket",
    "Bakry": "Bakery",
    "Bakrey": "Bakery",
    "Kade": "Kiosk",
    "Eatry": "Eatery",
    "Eat": "Eatery",
}

# Accepted seasonality labels and their spelling fixes.
SEASON_LABELS = ("Highly Favorable", "Favorable", "Moderate", "Un-Favorable", "Unfavorable")
SEASON_LABEL_ALIASES = {"Unfavorable": "Un-Favorable"}

# Numeric score of each seasonality label.
SEASON_SCORES = {
    "Highly Favorable": 1.3,
    "Favorable": 1.15,
    "Moderate": 1.0,
    "Un-Favorable": 0.8,
}

# Recency weight of an order line by its year; other years weigh 0.2.
YEAR_WEIGHTS = {2023: 0.10, 2024: 0.35, 2025: 0.55}
YEAR_WEIGHT_DEFAULT = 0.2

# Capacity multiplier by outlet size; other sizes get 1.0.
SIZE_MULTIPLIERS = {"Small": 0.80, "Medium": 1.00, "Large": 1.35, "Extra Large": 1.65}
SIZE_MULTIPLIER_DEFAULT = 1.0

# Province of each distributor; other distributors have none.
DISTRIBUTOR_PROVINCES = {
    "DIST_W_01": "Western",
    "DIST_W_02": "Western",
    "DIST_W_03": "Western",
    "DIST_C_01": "Central",
    "DIST_C_02": "Central",
    "DIST_C_03": "Central",
    "DIST_NW_01": "North-Western",
    "DIST_NW_02": "North-Western",
    "DIST_S_01": "Southern",
    "DIST_S_02": "Southern",
}

# Map marker codes by outlet size (other 20) and outlet type (other 5).
MAP_SIZE_CODES = {"Small": 10, "Medium": 30, "Large": 80}
MAP_SIZE_CODE_DEFAULT = 20
MAP_TYPE_CODES = {"Grocery": 0, "Hotel": 1, "Pharmacy": 2, "Kiosk": 3, "Eatery": 4}
MAP_TYPE_CODE_DEFAULT = 5

# Point-of-interest categories: (output column, tag key, match, values).
# "contains" is a substring match, "equals" an exact one; both case-sensitive.
POI_CATEGORIES = (
    ("poi_schools", "amenity", "contains", ("school", "college", "university")),
    ("poi_hospitals", "amenity", "contains", ("hospital", "clinic", "pharmacy")),
    ("poi_bus_stops", "highway", "equals", ("bus_stop",)),
    ("poi_fuel", "amenity", "equals", ("fuel",)),
    ("poi_worship", "amenity", "contains", ("place_of_worship",)),
    ("poi_markets", "shop", "contains", ("supermarket", "convenience", "marketplace")),
    ("poi_tourism", "tourism", "contains", ("hotel", "guest_house", "attraction")),
)

# Mean earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8

EPS = 1e-6


@dataclass(frozen=True)
class ScoreConfig:
    """Parameters of the potential estimate and the peer blend."""

    target_month: int = 1
    focus_sku: str = "SKU_06"
    high_frequency_threshold: int = 5
    holiday_rate: float = 0.02
    base_jan_weight: float = 0.6
    base_p90_weight: float = 0.4
    peak_weight: float = 0.85
    uncap_rate: float = 0.20
    uncap_floor: float = 1.001
    uncap_cap: float = 4.0
    ceiling_default: float = 1.5
    cv_rate: float = 0.08
    cv_default: float = 0.5
    cv_cap: float = 2.5
    sku_gap_rate: float = 0.10
    sku_gap_cap: float = 1.25
    reorder_rate: float = 0.05
    reorder_cap: float = 3.0
    cooler_rate: float = 0.06
    cooler_cap: int = 5
    blend_months: float = 24.0
    blend_cap: float = 0.8
    year_weights: dict = field(default_factory=lambda: dict(YEAR_WEIGHTS))
    year_weight_default: float = YEAR_WEIGHT_DEFAULT
    size_multipliers: dict = field(default_factory=lambda: dict(SIZE_MULTIPLIERS))
    # Options that take volumes and holidays by calendar period rather than by input row.
    monthly_volumes: bool = False  # statistics over monthly sums instead of single lines
    blend_year_months: bool = False  # peer blend weighted by year-months instead of calendar months
    distinct_holiday_dates: bool = False  # holiday uplift from distinct dates instead of rows


DEFAULT_SCORE = ScoreConfig()

# Raw input tables that predictions are made from.
PREDICTION_TABLES = ("txn_history", "outlet_master", "outlet_coords", "dist_seasonality", "holiday_list")

# Raw input tables, in the order they are ingested.
RAW_TABLES = (
    "txn_history",
    "outlet_master",
    "outlet_coords",
    "dist_seasonality",
    "holiday_list",
    "poi_nodes",
    "submission_template",
)
