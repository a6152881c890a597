"""Reference SQL (DuckDB dialect) stating what each job returns.

Each statement reads the raw tables registered as views under their table
names (txn_history, outlet_master, outlet_coords, dist_seasonality,
holiday_list, poi_nodes, submission_template). It is an independent,
single-machine statement of the same rules, used to check the Spark jobs on
small inputs. Jobs whose output is random or approximate (line_sample,
isolation-forest labels, approximate quantiles) have none.
"""

from __future__ import annotations

# White space as Unicode defines it (tabs, no-break and other wide spaces).
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    runs = f"regexp_extract_all({x}, '([{_CASED}]+|[^{_CASED}]+)', 1)"
    fix = f"list_transform({runs}, lambda r: CASE WHEN regexp_matches(r, '^[{_CASED}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END)"
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string({fix}, '') END"


def _label(x: str) -> str:
    return _title(_strip(x))


def _nn(x: str) -> str:
    """NaN as NULL."""
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


def _out(x: str, lo, hi) -> str:
    return f"coalesce(NOT ({x} BETWEEN {lo} AND {hi}), false)"


def _badfmt(x: str, pattern: str) -> str:
    return f"NOT coalesce(regexp_matches({x}, '^(?:{pattern})'), false)"


def _round4(x: str) -> str:
    return f"(floor(({x}) * 10000.0 + 0.5 + 1e-6) / 10000.0)"


_OUTLET_FMT = r"OUT_\p{Nd}{5}"
_DIST_FMT = r"DIST_(W|C|NW|S)_0[0-9]"
TXN = "Outlet_ID, Year, Month, Distributor_ID, SKU_ID, Volume_Liters, Total_Bill_Value"
_TYPE_ALIAS = (
    "CASE {v} WHEN 'Grocry' THEN 'Grocery' WHEN 'Groc' THEN 'Grocery' WHEN 'Smmt' THEN 'Supermarket' "
    "WHEN 'Supermarkt' THEN 'Supermarket' WHEN 'Super Market' THEN 'Supermarket' WHEN 'Bakry' THEN 'Bakery' "
    "WHEN 'Bakrey' THEN 'Bakery' WHEN 'Kade' THEN 'Kiosk' WHEN 'Eatry' THEN 'Eatery' WHEN 'Eat' THEN 'Eatery' "
    "ELSE {v} END"
)
_PROVINCE = (
    "CASE {d} WHEN 'DIST_W_01' THEN 'Western' WHEN 'DIST_W_02' THEN 'Western' WHEN 'DIST_W_03' THEN 'Western' "
    "WHEN 'DIST_C_01' THEN 'Central' WHEN 'DIST_C_02' THEN 'Central' WHEN 'DIST_C_03' THEN 'Central' "
    "WHEN 'DIST_NW_01' THEN 'North-Western' WHEN 'DIST_NW_02' THEN 'North-Western' "
    "WHEN 'DIST_S_01' THEN 'Southern' WHEN 'DIST_S_02' THEN 'Southern' END"
)


def _type_clean(x: str) -> str:
    return _TYPE_ALIAS.format(v=_label(x))


SILVER_CTES = f"""
m_dup AS (SELECT Outlet_ID, count(*) AS n FROM outlet_master GROUP BY Outlet_ID HAVING count(*) > 1),
m_tag AS (
  SELECT m.Outlet_ID, m.Outlet_Size, m.Cooler_Count, m.Outlet_Type,
         (m.Outlet_ID IS NULL OR m.Outlet_Size IS NULL OR m.Outlet_Type IS NULL) AS r_null,
         (d.n IS NOT NULL) AS r_dup,
         {_badfmt('m.Outlet_ID', _OUTLET_FMT)} AS r_fmt
  FROM outlet_master m LEFT JOIN m_dup d ON m.Outlet_ID IS NOT DISTINCT FROM d.Outlet_ID),
m_kept AS (SELECT * FROM m_tag WHERE NOT (r_null OR r_dup OR r_fmt)),
silver_outlets AS (
  SELECT Outlet_ID,
         {_label('Outlet_Size')} AS Outlet_Size,
         coalesce(CAST(trunc(TRY_CAST({_strip('Cooler_Count')} AS DOUBLE)) AS INTEGER), 0) AS Cooler_Count,
         {_type_clean('Outlet_Type')} AS Outlet_Type
  FROM m_kept),
outlet_rejects AS (
  SELECT Outlet_ID, Outlet_Size, Cooler_Count, Outlet_Type, 'null_mandatory_field' AS __reject_reason__, 'outlet_master' AS __source_dataset__ FROM m_tag WHERE r_null
  UNION ALL SELECT Outlet_ID, Outlet_Size, Cooler_Count, Outlet_Type, 'duplicate_outlet', 'outlet_master' FROM m_tag WHERE r_dup
  UNION ALL SELECT Outlet_ID, Outlet_Size, Cooler_Count, Outlet_Type, 'bad_outlet_id_format', 'outlet_master' FROM m_tag WHERE r_fmt),
s_tag AS (
  SELECT *, NOT coalesce(Seasonality_Index IN ('Highly Favorable', 'Favorable', 'Moderate', 'Un-Favorable', 'Unfavorable'), false) AS r_bad
  FROM dist_seasonality),
silver_seasonality AS (
  SELECT Distributor_ID, Year, Month,
         CASE WHEN Seasonality_Index = 'Unfavorable' THEN 'Un-Favorable' ELSE Seasonality_Index END AS Seasonality_Index,
         CAST(CASE Seasonality_Index WHEN 'Highly Favorable' THEN 1.3 WHEN 'Favorable' THEN 1.15 WHEN 'Moderate' THEN 1.0
              ELSE 0.8 END AS DOUBLE) AS Seasonality_Score
  FROM s_tag WHERE NOT r_bad),
seasonality_rejects AS (
  SELECT Distributor_ID, Year, Month, Seasonality_Index, 'invalid_seasonality_index' AS __reject_reason__, 'seasonality' AS __source_dataset__
  FROM s_tag WHERE r_bad),
c_tag AS (
  SELECT Outlet_ID, Latitude, Longitude,
         (Outlet_ID IS NULL OR Latitude IS NULL OR isnan(Latitude) OR Longitude IS NULL OR isnan(Longitude)) AS r_null,
         {_out(_nn('Latitude'), 5.9, 9.9)} AS r_lat,
         {_out(_nn('Longitude'), 79.5, 82.0)} AS r_lon
  FROM outlet_coords),
silver_coordinates AS (SELECT Outlet_ID, Latitude, Longitude FROM c_tag WHERE NOT (r_null OR r_lat OR r_lon)),
coordinate_rejects AS (
  SELECT Outlet_ID, Latitude, Longitude, 'null_mandatory_field' AS __reject_reason__, 'coordinates' AS __source_dataset__ FROM c_tag WHERE r_null
  UNION ALL SELECT Outlet_ID, Latitude, Longitude, 'latitude_outside_sri_lanka', 'coordinates' FROM c_tag WHERE r_lat
  UNION ALL SELECT Outlet_ID, Latitude, Longitude, 'longitude_outside_sri_lanka', 'coordinates' FROM c_tag WHERE r_lon),
hol AS (
  SELECT Date AS d FROM holiday_list
  WHERE regexp_full_match(Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}:[0-9]{{2}})')),
hol_ts AS (
  SELECT try_strptime(substr(d, 1, 19), '%Y-%m-%dT%H:%M:%S') AS lt,
         CASE WHEN d LIKE '%Z' THEN 0 ELSE (CASE WHEN substr(d, 20, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(d, 21, 2) AS INTEGER) * 60 + CAST(substr(d, 24, 2) AS INTEGER)) END AS off
  FROM hol),
holidays_per_month AS (
  SELECT CAST(year(lt - to_minutes(off)) AS INTEGER) AS Year, CAST(month(lt - to_minutes(off)) AS INTEGER) AS Month,
         CAST(count(*) AS BIGINT) AS Holiday_Count
  FROM hol_ts WHERE lt IS NOT NULL GROUP BY 1, 2),
g_raw AS (SELECT {TXN}, count(*) AS copies FROM txn_history GROUP BY ALL),
g AS (
  SELECT *, coalesce(sum(copies) OVER (
    PARTITION BY Outlet_ID, Year, Month, Distributor_ID, SKU_ID, {_nn('Volume_Liters')}, {_nn('Total_Bill_Value')}
    ORDER BY (CASE WHEN isnan(Volume_Liters) THEN 1 ELSE 0 END + CASE WHEN isnan(Total_Bill_Value) THEN 2 ELSE 0 END + 3) % 4
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM g_raw),
g_tag AS (
  SELECT *,
    (Outlet_ID IS NULL OR Year IS NULL OR Month IS NULL OR Distributor_ID IS NULL OR SKU_ID IS NULL
     OR Volume_Liters IS NULL OR isnan(Volume_Liters) OR Total_Bill_Value IS NULL OR isnan(Total_Bill_Value)) AS r_null,
    {_out(_nn('Volume_Liters'), 0.001, 99999)} AS r_vol,
    {_out(_nn('Total_Bill_Value'), 0.001, 9999999)} AS r_bill,
    {_out('Year', 2020, 2025)} AS r_year,
    {_out('Month', 1, 12)} AS r_month,
    {_badfmt('Outlet_ID', _OUTLET_FMT)} AS r_ofmt,
    {_badfmt('Distributor_ID', _DIST_FMT)} AS r_dfmt
  FROM g),
g_rules AS (SELECT *, (r_null OR r_vol OR r_bill OR r_year OR r_month OR r_ofmt OR r_dfmt) AS r_any FROM g_tag),
passing AS (SELECT {TXN} FROM g_rules WHERE NOT r_any),
silver_lines AS (SELECT * FROM passing WHERE Outlet_ID IN (SELECT Outlet_ID FROM silver_outlets)),
orphan_lines AS (SELECT * FROM passing WHERE Outlet_ID NOT IN (SELECT Outlet_ID FROM silver_outlets)),
per_copy AS (SELECT *, unnest(generate_series(1, copies)) AS k FROM g_rules WHERE r_any OR copies > 1),
transaction_rejects AS (
  SELECT {TXN}, 'null_mandatory_field' AS __reject_reason__, 'transactions' AS __source_dataset__ FROM per_copy WHERE r_null
  UNION ALL SELECT {TXN}, 'non_positive_volume', 'transactions' FROM per_copy WHERE r_vol
  UNION ALL SELECT {TXN}, 'non_positive_bill_value', 'transactions' FROM per_copy WHERE r_bill
  UNION ALL SELECT {TXN}, 'year_out_of_range', 'transactions' FROM per_copy WHERE r_year
  UNION ALL SELECT {TXN}, 'month_out_of_range', 'transactions' FROM per_copy WHERE r_month
  UNION ALL SELECT {TXN}, 'bad_outlet_id_format', 'transactions' FROM per_copy WHERE r_ofmt
  UNION ALL SELECT {TXN}, 'bad_distributor_id_format', 'transactions' FROM per_copy WHERE r_dfmt
  UNION ALL SELECT {TXN}, 'exact_copy_duplicate', 'transactions' FROM per_copy WHERE before + k > 1
  UNION ALL SELECT {TXN}, 'outlet_id_not_in_master', 'transactions' FROM orphan_lines
  UNION ALL SELECT {TXN}, 'distributor_not_in_seasonality', 'transactions' FROM silver_lines
      WHERE Distributor_ID NOT IN (SELECT Distributor_ID FROM silver_seasonality)),
high_frequency_review AS (
  SELECT Outlet_ID, Year, Month, SKU_ID, CAST(count(*) AS BIGINT) AS order_count FROM txn_history
  WHERE Outlet_ID IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL AND SKU_ID IS NOT NULL
  GROUP BY ALL HAVING count(*) > 5)
"""

GOLD_CTES = f"""
wl AS (SELECT *, CAST(CASE Year WHEN 2023 THEN 0.10 WHEN 2024 THEN 0.35 WHEN 2025 THEN 0.55 ELSE 0.2 END AS DOUBLE) AS w,
              Month = 1 AS jan, SKU_ID = 'SKU_06' AS sku FROM silver_lines),
agg AS (
  SELECT Outlet_ID,
    sum(Volume_Liters) AS total_volume, avg(Volume_Liters) AS mean_monthly_vol, max(Volume_Liters) AS max_monthly_vol,
    quantile_cont(Volume_Liters, 0.9) AS p90_vol, quantile_cont(Volume_Liters, 0.95) AS p95_vol,
    stddev_samp(Volume_Liters) AS std_vol, CAST(count(*) AS BIGINT) AS n_transactions,
    CAST(count(DISTINCT Month) AS BIGINT) AS n_distinct_months, CAST(count(DISTINCT SKU_ID) AS BIGINT) AS n_distinct_skus,
    avg(Total_Bill_Value) AS mean_bill_value, max(Total_Bill_Value) AS max_bill_value,
    max(Volume_Liters) FILTER (WHERE jan) AS jan_max_vol,
    CAST(count(*) FILTER (WHERE jan) AS BIGINT) AS jan_count,
    CAST(count(DISTINCT Year) FILTER (WHERE jan) AS BIGINT) AS jan_years_present,
    sum(Volume_Liters * w) FILTER (WHERE jan) / sum(w) FILTER (WHERE jan) AS jan_weighted_mean,
    avg(Volume_Liters) FILTER (WHERE jan AND Year = 2025) AS jan_2025_vol,
    avg(Volume_Liters) FILTER (WHERE jan AND Year = 2024) AS jan_2024_vol,
    avg(Volume_Liters) FILTER (WHERE sku) AS sku06_mean_vol,
    max(Volume_Liters) FILTER (WHERE sku) AS sku06_max_vol,
    sum(Volume_Liters) FILTER (WHERE sku) AS sku06_total_vol,
    CAST(count(DISTINCT Month) FILTER (WHERE sku) AS BIGINT) AS sku06_active_months,
    count(*) FILTER (WHERE sku) AS sku_lines,
    max(Volume_Liters) FILTER (WHERE sku AND jan) AS sku06_jan_max,
    sum(Volume_Liters * w) FILTER (WHERE sku AND jan) / sum(w) FILTER (WHERE sku AND jan) AS sku06_jan_weighted_mean
  FROM wl GROUP BY Outlet_ID),
feat AS (
  SELECT *, std_vol / (mean_monthly_vol + 1e-6) AS cv, max_monthly_vol / (mean_monthly_vol + 1e-6) AS ceiling_ratio,
         total_volume / (n_distinct_skus + 1e-6) AS volume_per_sku, sku06_total_vol / (total_volume + 1e-6) AS sku06_share
  FROM agg),
dist_counts AS (SELECT Outlet_ID, Distributor_ID, count(*) AS c FROM silver_lines GROUP BY 1, 2),
prim AS (
  SELECT Outlet_ID, Distributor_ID FROM (
    SELECT *, row_number() OVER (PARTITION BY Outlet_ID ORDER BY c DESC, Distributor_ID ASC) AS rn FROM dist_counts)
  WHERE rn = 1),
reorder AS (
  SELECT Outlet_ID, avg(n) AS avg_monthly_reorders FROM (
    SELECT Outlet_ID, Year, Month, count(*) AS n FROM txn_history
    WHERE Outlet_ID IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL GROUP BY 1, 2, 3)
  GROUP BY Outlet_ID),
latest_jan AS (
  SELECT Distributor_ID, Year, Seasonality_Index, Seasonality_Score FROM (
    SELECT *, row_number() OVER (PARTITION BY Distributor_ID ORDER BY Year DESC, Seasonality_Score DESC, Seasonality_Index) AS rn
    FROM silver_seasonality WHERE Month = 1)
  WHERE rn = 1),
uplift AS (SELECT coalesce(1 + 0.02 * avg(Holiday_Count) FILTER (WHERE Month = 1), 1.0)::DOUBLE AS holiday_uplift FROM holidays_per_month),
ctx AS (
  SELECT p.Outlet_ID, o.Outlet_Size, o.Cooler_Count, o.Outlet_Type, c.Latitude, c.Longitude, p.Distributor_ID,
         coalesce(lj.Seasonality_Score, 1.0)::DOUBLE AS Seasonality_Score,
         CAST(CASE o.Outlet_Size WHEN 'Small' THEN 0.80 WHEN 'Medium' THEN 1.00 WHEN 'Large' THEN 1.35 WHEN 'Extra Large' THEN 1.65 ELSE 1.0 END AS DOUBLE) AS size_mult,
         (1 + 0.06 * least(greatest(coalesce(o.Cooler_Count, 0), 0), 5))::DOUBLE AS cooler_mult
  FROM prim p LEFT JOIN silver_outlets o ON p.Outlet_ID = o.Outlet_ID
  LEFT JOIN silver_coordinates c ON p.Outlet_ID = c.Outlet_ID
  LEFT JOIN latest_jan lj ON p.Distributor_ID = lj.Distributor_ID),
gap_rows AS (SELECT x.*, f.sku06_mean_vol FROM ctx x LEFT JOIN feat f ON x.Outlet_ID = f.Outlet_ID),
gap_groups AS (
  SELECT Outlet_Type, Outlet_Size, quantile_cont(sku06_mean_vol, 0.5) AS med, min(sku06_mean_vol) AS mn
  FROM gap_rows GROUP BY 1, 2),
gapped AS (
  SELECT r.*, coalesce(r.sku06_mean_vol - gg.med, gg.mn - gg.med) AS sku06_peer_gap
  FROM gap_rows r LEFT JOIN gap_groups gg
    ON r.Outlet_Type IS NOT DISTINCT FROM gg.Outlet_Type AND r.Outlet_Size IS NOT DISTINCT FROM gg.Outlet_Size),
gold AS (
  SELECT f.Outlet_ID, f.total_volume, f.mean_monthly_vol, f.max_monthly_vol, f.p90_vol, f.p95_vol, f.std_vol, f.n_transactions,
         f.n_distinct_months, f.n_distinct_skus, f.mean_bill_value, f.max_bill_value, f.cv, f.ceiling_ratio, f.volume_per_sku,
         f.jan_max_vol, nullif(f.jan_count, 0) AS jan_count, nullif(f.jan_years_present, 0) AS jan_years_present,
         f.jan_weighted_mean, f.jan_2025_vol, f.jan_2024_vol, coalesce(r.avg_monthly_reorders, 1.0) AS avg_monthly_reorders,
         x.Outlet_Size, x.Cooler_Count, x.Outlet_Type, x.Latitude, x.Longitude, x.Distributor_ID, x.Seasonality_Score,
         x.size_mult, x.cooler_mult, f.sku06_mean_vol, f.sku06_max_vol, f.sku06_share, f.sku06_jan_weighted_mean, x.sku06_peer_gap
  FROM gapped x JOIN feat f ON x.Outlet_ID = f.Outlet_ID LEFT JOIN reorder r ON x.Outlet_ID = r.Outlet_ID),
factors AS (
  SELECT *,
    CASE WHEN coalesce(jan_max_vol, 0) > b1 THEN 0.85 * coalesce(jan_max_vol, 0) + 0.15 * b1 ELSE b1 END AS base,
    1 + 0.20 * ln(least(greatest(coalesce(ceiling_ratio, 1.5), 1.001), 4)) AS uncap_mult,
    1 + 0.08 * least(coalesce(cv, 0.5), 2.5) AS cv_mult,
    least(1 + greatest(0, -coalesce(sku06_peer_gap, 0)) / (coalesce(mean_monthly_vol, 1) + 1e-6) * 0.10, 1.25) AS sku06_uplift,
    1 + least(coalesce(avg_monthly_reorders, 1) - 1, 3) * 0.05 AS reorder_mult
  FROM (
    SELECT *, CASE WHEN b0 = 0 THEN coalesce(mean_monthly_vol, 1) ELSE b0 END AS b1 FROM (
      SELECT *, CASE WHEN coalesce(jan_weighted_mean, 0) > 0 THEN 0.6 * coalesce(jan_weighted_mean, 0) + 0.4 * coalesce(p90_vol, 0)
                     ELSE coalesce(p90_vol, 0) END AS b0
      FROM gold))),
pbp AS (
  SELECT f.*, {_round4('greatest(base * uncap_mult * cv_mult * sku06_uplift * coalesce(Seasonality_Score, 1.0) * u.holiday_uplift * coalesce(size_mult, 1.0) * coalesce(cooler_mult, 1.0) * reorder_mult, coalesce(mean_monthly_vol, 1))')} AS potential_before_peer
  FROM factors f CROSS JOIN uplift u),
peer_mu AS (SELECT Outlet_Type, Outlet_Size, quantile_cont(potential_before_peer, 0.5) AS mu FROM pbp GROUP BY 1, 2),
scores AS (
  SELECT p.*, CASE WHEN p.potential_before_peer < m.mu
      THEN {_round4('p.potential_before_peer * least(p.n_distinct_months / 24.0, 0.8) + m.mu * (1 - least(p.n_distinct_months / 24.0, 0.8))')}
      ELSE p.potential_before_peer END AS Maximum_Monthly_Liters
  FROM pbp p LEFT JOIN peer_mu m ON p.Outlet_Type IS NOT DISTINCT FROM m.Outlet_Type AND p.Outlet_Size IS NOT DISTINCT FROM m.Outlet_Size),
best AS (SELECT Outlet_ID, max(Maximum_Monthly_Liters) AS Maximum_Monthly_Liters FROM scores GROUP BY Outlet_ID),
predictions AS (SELECT CAST(row_number() OVER (ORDER BY Outlet_ID) AS BIGINT) AS row_id, Outlet_ID, Maximum_Monthly_Liters FROM best)
"""


def _with(final: str, gold: bool = False) -> str:
    ctes = SILVER_CTES.strip() + (",\n" + GOLD_CTES.strip() if gold else "")
    return f"WITH {ctes}\n{final.strip()}\n"


def _hist(values_sql: str, bins: int, gold: bool = False) -> str:
    return _with(
        f"""
, vals AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL AND NOT isnan(x)),
rng AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS n FROM vals),
binned AS (SELECT CAST(least(floor((x - lo) * {bins} / (hi - lo)), {bins - 1}) AS INTEGER) AS bin, count(*) AS n
           FROM vals CROSS JOIN rng GROUP BY 1),
frame AS (SELECT CAST(b AS INTEGER) AS bin, lo, hi FROM rng, range({bins}) t(b) WHERE rng.n > 0)
SELECT f.bin, f.lo + f.bin * (f.hi - f.lo) / {bins} AS lower, f.lo + (f.bin + 1) * (f.hi - f.lo) / {bins} AS upper,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n
FROM frame f LEFT JOIN binned b ON f.bin = b.bin
""".replace("\n, vals", ", vals", 1),
        gold,
    ).replace("\n, vals AS", ",\nvals AS")


def _box(source: str, group: str, value: str, gold: bool = False) -> str:
    return _with(
        f"""
, bx AS (SELECT {group} AS grp, CAST({value} AS DOUBLE) AS v FROM {source} WHERE {group} IS NOT NULL AND {value} IS NOT NULL AND NOT isnan(CAST({value} AS DOUBLE))),
q AS (SELECT grp, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM bx GROUP BY grp)
SELECT q.grp AS {group}, CAST(count(*) AS BIGINT) AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE v < q.q1 - 1.5 * (q.q3 - q.q1) OR v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS n_outliers
FROM bx JOIN q ON bx.grp = q.grp GROUP BY q.grp, q.q1, q.median, q.q3
""",
        gold,
    ).replace("\n, bx AS", ",\nbx AS")


def _extra(final: str, gold: bool = False) -> str:
    """A final part that starts with more CTEs (", name AS (...)")."""
    return _with(final, gold).replace("\n, ", ",\n", 1)


_POI_CTES = f"""
, poi AS (
  SELECT DISTINCT ON (poi_id) poi_id, Latitude AS plat, Longitude AS plon,
    coalesce(tags['amenity'] LIKE '%school%' OR tags['amenity'] LIKE '%college%' OR tags['amenity'] LIKE '%university%', false) AS c_schools,
    coalesce(tags['amenity'] LIKE '%hospital%' OR tags['amenity'] LIKE '%clinic%' OR tags['amenity'] LIKE '%pharmacy%', false) AS c_hospitals,
    coalesce(tags['highway'] = 'bus_stop', false) AS c_bus_stops,
    coalesce(tags['amenity'] = 'fuel', false) AS c_fuel,
    coalesce(tags['amenity'] LIKE '%place\\_of\\_worship%' ESCAPE '\\', false) AS c_worship,
    coalesce(tags['shop'] LIKE '%supermarket%' OR tags['shop'] LIKE '%convenience%' OR tags['shop'] LIKE '%marketplace%', false) AS c_markets,
    coalesce(tags['tourism'] LIKE '%hotel%' OR tags['tourism'] LIKE '%guest\\_house%' ESCAPE '\\' OR tags['tourism'] LIKE '%attraction%', false) AS c_tourism
  FROM poi_nodes
  WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND NOT isnan(Latitude) AND NOT isnan(Longitude)
    AND tags IS NOT NULL AND cardinality(tags) > 0),
"""


def _poi_counts(points: str) -> str:
    """Brute force: every point against every POI."""
    cats = ["schools", "hospitals", "bus_stops", "fuel", "worship", "markets", "tourism"]
    counts = ", ".join(
        f"CAST(count(DISTINCT CASE WHEN d <= 500 AND c_{c} THEN poi_id END) AS BIGINT) AS poi_{c}" for c in cats
    )
    return f"""
pts AS ({points}),
pts_n AS (SELECT *, row_number() OVER () AS pid FROM pts),
pairs AS (
  SELECT p.pid, poi.*, 2 * 6371008.8 * asin(least(1.0, sqrt(
      pow(sin(radians(poi.plat - p.Latitude) / 2), 2)
      + cos(radians(p.Latitude)) * cos(radians(poi.plat)) * pow(sin(radians(poi.plon - p.Longitude) / 2), 2)))) AS d
  FROM pts_n p JOIN poi ON abs(poi.plat - p.Latitude) < 0.01),
poi_counts AS (
  SELECT p.Outlet_ID, p.Latitude, p.Longitude, {counts.replace('count(DISTINCT CASE', 'count(DISTINCT CASE')}
  FROM pts_n p LEFT JOIN pairs ON p.pid = pairs.pid GROUP BY p.pid, p.Outlet_ID, p.Latitude, p.Longitude)
"""


REFERENCE_SQL: dict[str, str] = {
    "bronze_ingest": """
SELECT 'txn_history' AS source, CAST(count(*) AS BIGINT) AS n_rows, 7 AS n_columns FROM txn_history
UNION ALL SELECT 'outlet_master', count(*), 4 FROM outlet_master
UNION ALL SELECT 'outlet_coords', count(*), 3 FROM outlet_coords
UNION ALL SELECT 'dist_seasonality', count(*), 4 FROM dist_seasonality
UNION ALL SELECT 'holiday_list', count(*), 3 FROM holiday_list
UNION ALL SELECT 'poi_nodes', count(*), 4 FROM poi_nodes
UNION ALL SELECT 'submission_template', count(*), 3 FROM submission_template
""",
    "silver_transactions": _with("SELECT * FROM silver_lines"),
    "transaction_rejects": _with("SELECT * FROM transaction_rejects"),
    "silver_outlets": _with("SELECT * FROM silver_outlets"),
    "outlet_rejects": _with("SELECT * FROM outlet_rejects"),
    "silver_coordinates": _with("SELECT * FROM silver_coordinates"),
    "coordinate_rejects": _with("SELECT * FROM coordinate_rejects"),
    "silver_seasonality": _with("SELECT * FROM silver_seasonality"),
    "seasonality_rejects": _with("SELECT * FROM seasonality_rejects"),
    "holidays_per_month": _with("SELECT * FROM holidays_per_month"),
    "high_frequency_review": _with("SELECT * FROM high_frequency_review"),
    "data_quality_report": _with(
        """
SELECT __source_dataset__ AS dataset, __reject_reason__ AS reason, CAST(count(*) AS BIGINT) AS violations FROM (
  SELECT __source_dataset__, __reject_reason__ FROM transaction_rejects
  UNION ALL SELECT __source_dataset__, __reject_reason__ FROM outlet_rejects
  UNION ALL SELECT __source_dataset__, __reject_reason__ FROM coordinate_rejects
  UNION ALL SELECT __source_dataset__, __reject_reason__ FROM seasonality_rejects) GROUP BY 1, 2
UNION ALL SELECT 'transactions', '__clean__', (SELECT count(*) FROM silver_lines)
UNION ALL SELECT 'transactions', '__quarantined_rows__', (SELECT count(*) FROM txn_history) - (SELECT count(*) FROM silver_lines)
UNION ALL SELECT 'outlet_master', '__clean__', (SELECT count(*) FROM silver_outlets)
UNION ALL SELECT 'outlet_master', '__quarantined_rows__', (SELECT count(*) FROM outlet_master) - (SELECT count(*) FROM silver_outlets)
UNION ALL SELECT 'coordinates', '__clean__', (SELECT count(*) FROM silver_coordinates)
UNION ALL SELECT 'coordinates', '__quarantined_rows__', (SELECT count(*) FROM outlet_coords) - (SELECT count(*) FROM silver_coordinates)
UNION ALL SELECT 'seasonality', '__clean__', (SELECT count(*) FROM silver_seasonality)
UNION ALL SELECT 'seasonality', '__quarantined_rows__', (SELECT count(*) FROM dist_seasonality) - (SELECT count(*) FROM silver_seasonality)
"""
    ),
    "outlets_without_coordinates": _with(
        "SELECT Outlet_ID FROM silver_outlets WHERE Outlet_ID NOT IN (SELECT Outlet_ID FROM silver_coordinates WHERE Outlet_ID IS NOT NULL)"
    ),
    "duplicate_coordinate_outlets": _with(
        """
SELECT Outlet_ID, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT (Latitude, Longitude)) AS BIGINT) AS n_positions
FROM silver_coordinates GROUP BY Outlet_ID HAVING count(*) > 1
"""
    ),
    "orphan_outlet_summary": _with(
        """
SELECT o.Outlet_ID, CAST(count(*) AS BIGINT) AS n_lines, sum(Volume_Liters) AS total_volume,
       printf('%04d-%02d', CAST(min(Year * 100 + Month) // 100 AS INTEGER), CAST(min(Year * 100 + Month) % 100 AS INTEGER)) AS first_period,
       printf('%04d-%02d', CAST(max(Year * 100 + Month) // 100 AS INTEGER), CAST(max(Year * 100 + Month) % 100 AS INTEGER)) AS last_period,
       bool_or(o.Outlet_ID IN (SELECT Outlet_ID FROM outlet_master WHERE Outlet_ID IS NOT NULL)) AS in_raw_master
FROM orphan_lines o GROUP BY o.Outlet_ID
"""
    ),
    "outlet_type_spellings": _with(
        f"""
SELECT 'Outlet_Type' AS field, Outlet_Type AS raw_value, {_type_clean('Outlet_Type')} AS clean_value, CAST(count(*) AS BIGINT) AS n_rows
FROM m_kept GROUP BY 1, 2, 3
UNION ALL
SELECT 'Outlet_Size', Outlet_Size, {_label('Outlet_Size')}, CAST(count(*) AS BIGINT) FROM m_kept GROUP BY 1, 2, 3
"""
    ),
    "swapped_coordinate_candidates": _with(
        """
SELECT Outlet_ID, Longitude AS Latitude, Latitude AS Longitude FROM c_tag
WHERE NOT r_null AND (r_lat OR r_lon) AND Longitude BETWEEN 5.9 AND 9.9 AND Latitude BETWEEN 79.5 AND 82.0
"""
    ),
    "reject_counts_by_period": _with(
        """
SELECT Year, Month, __reject_reason__, CAST(count(*) AS BIGINT) AS n_rows FROM transaction_rejects
WHERE Year IS NOT NULL AND Month IS NOT NULL GROUP BY 1, 2, 3
"""
    ),
    "outlet_volume_features": _with(
        """
SELECT Outlet_ID, total_volume, mean_monthly_vol, max_monthly_vol, p90_vol, p95_vol, std_vol, n_transactions,
       n_distinct_months, n_distinct_skus, mean_bill_value, max_bill_value, cv, ceiling_ratio, volume_per_sku FROM feat
""",
        gold=True,
    ),
    "january_features": _with(
        """
SELECT Outlet_ID, jan_max_vol, jan_count, jan_years_present, jan_weighted_mean, jan_2025_vol, jan_2024_vol
FROM feat WHERE jan_count > 0
""",
        gold=True,
    ),
    "outlet_reorder_rate": _with("SELECT * FROM reorder", gold=True),
    "outlet_context_features": _with("SELECT * FROM ctx", gold=True),
    "latest_january_seasonality": _with("SELECT * FROM latest_jan", gold=True),
    "january_holiday_uplift": _with("SELECT * FROM uplift", gold=True),
    "focus_sku_features": _with(
        """
SELECT Outlet_ID, sku06_mean_vol, sku06_max_vol, sku06_total_vol, sku06_active_months, sku06_share, sku06_jan_max,
       sku06_jan_weighted_mean FROM feat WHERE sku_lines > 0
""",
        gold=True,
    ),
    "sku06_peer_gap": _with(
        "SELECT Outlet_ID, Latitude, Longitude, Outlet_Type, Outlet_Size, sku06_mean_vol, sku06_peer_gap FROM gapped",
        gold=True,
    ),
    "outlet_geo_profile": _with(
        """
SELECT c.Outlet_ID, c.Latitude, c.Longitude, o.Outlet_Size, o.Outlet_Type, t.total_volume,
       coalesce(ln(1 + t.total_volume), 0.0) AS log_volume,
       CAST(CASE o.Outlet_Size WHEN 'Small' THEN 10 WHEN 'Medium' THEN 30 WHEN 'Large' THEN 80 ELSE 20 END AS INTEGER) AS size_code,
       CAST(CASE o.Outlet_Type WHEN 'Grocery' THEN 0 WHEN 'Hotel' THEN 1 WHEN 'Pharmacy' THEN 2 WHEN 'Kiosk' THEN 3
            WHEN 'Eatery' THEN 4 ELSE 5 END AS INTEGER) AS type_code
FROM silver_coordinates c LEFT JOIN silver_outlets o ON c.Outlet_ID = o.Outlet_ID
LEFT JOIN (SELECT Outlet_ID, sum(Volume_Liters) AS total_volume FROM silver_lines GROUP BY 1) t ON c.Outlet_ID = t.Outlet_ID
"""
    ),
    "potential_factors": _with(
        "SELECT Outlet_ID, Latitude, Longitude, base, uncap_mult, cv_mult, sku06_uplift, reorder_mult FROM factors", gold=True
    ),
    "outlet_potential_scores": _with(
        """
SELECT Outlet_ID, Latitude, Longitude, Outlet_Type, Outlet_Size, n_distinct_months, potential_before_peer,
       Maximum_Monthly_Liters FROM scores
""",
        gold=True,
    ),
    "potential_predictions": _with("SELECT * FROM predictions", gold=True),
    "template_predictions": _with(
        """
SELECT CAST(row_number() OVER (ORDER BY t.pos) AS BIGINT) AS row_id, p.Outlet_ID, p.Maximum_Monthly_Liters
FROM best p JOIN (SELECT Outlet_ID, max(row_id) AS pos FROM submission_template WHERE Outlet_ID IS NOT NULL GROUP BY 1) t
  ON p.Outlet_ID = t.Outlet_ID
""",
        gold=True,
    ),
    "template_missing_outlets": _with(
        """
SELECT t.Outlet_ID, CAST(t.first_row_id AS BIGINT) AS first_row_id,
       CASE WHEN t.Outlet_ID IN (SELECT Outlet_ID FROM silver_outlets) THEN 'no_clean_lines' ELSE 'not_in_master' END AS reason
FROM (SELECT Outlet_ID, min(row_id) AS first_row_id FROM submission_template WHERE Outlet_ID IS NOT NULL GROUP BY 1) t
WHERE t.Outlet_ID NOT IN (SELECT Outlet_ID FROM best)
""",
        gold=True,
    ),
    "peer_group_medians": _with(
        """
SELECT Outlet_Type, Outlet_Size, CAST(count(*) AS BIGINT) AS n_rows, quantile_cont(potential_before_peer, 0.5) AS median_before,
       quantile_cont(Maximum_Monthly_Liters, 0.5) AS median_after, quantile_cont(sku06_mean_vol, 0.5) AS median_sku06_mean_vol
FROM scores GROUP BY 1, 2
""",
        gold=True,
    ),
    "peer_uplift_report": _with(
        """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE Maximum_Monthly_Liters - potential_before_peer > 0) AS BIGINT) AS n_lifted,
       CAST(count(*) FILTER (WHERE Maximum_Monthly_Liters - potential_before_peer > 0.01) AS BIGINT) AS n_lifted_001,
       min(Maximum_Monthly_Liters) AS min_potential, quantile_cont(Maximum_Monthly_Liters, 0.5) AS median_potential,
       max(Maximum_Monthly_Liters) AS max_potential
FROM scores
""",
        gold=True,
    ),
    "potential_geo": _with(
        """
SELECT Outlet_ID, Latitude, Longitude, Maximum_Monthly_Liters FROM scores
WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND Maximum_Monthly_Liters IS NOT NULL
""",
        gold=True,
    ),
    "potential_by_province": _with(
        f"""
SELECT {_PROVINCE.format(d='pr.Distributor_ID')} AS Province, CAST(count(*) AS BIGINT) AS n_outlets,
       sum(b.Maximum_Monthly_Liters) AS total_potential, quantile_cont(b.Maximum_Monthly_Liters, 0.5) AS median_potential
FROM best b LEFT JOIN prim pr ON b.Outlet_ID = pr.Outlet_ID GROUP BY 1
""",
        gold=True,
    ),
    "run_summary": _with(
        """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM best) AS n_outlets,
       (SELECT CAST(count(*) AS BIGINT) FROM silver_lines) AS clean_lines,
       (SELECT CAST(count(*) AS BIGINT) FROM txn_history) - (SELECT count(*) FROM passing) AS quarantined_lines,
       (SELECT CAST(count(*) AS BIGINT) FROM orphan_lines) AS orphan_lines,
       (SELECT quantile_cont(Maximum_Monthly_Liters, 0.5) FROM best) AS median_potential,
       (SELECT max(Maximum_Monthly_Liters) FROM best) AS max_potential
""",
        gold=True,
    ),
    "outlet_type_counts": _with(
        """
SELECT Outlet_Type, CAST(count(*) AS BIGINT) AS n_outlets, count(*) / sum(count(*)) OVER () AS share
FROM silver_outlets WHERE Outlet_Type IS NOT NULL GROUP BY 1
"""
    ),
    "outlet_size_counts": _with(
        """
SELECT Outlet_Size, CAST(count(*) AS BIGINT) AS n_outlets, count(*) / sum(count(*)) OVER () AS share
FROM silver_outlets WHERE Outlet_Size IS NOT NULL GROUP BY 1
"""
    ),
    "distributor_line_counts": _with(
        """
SELECT Distributor_ID, CAST(count(*) AS BIGINT) AS n_lines, count(*) / sum(count(*)) OVER () AS share
FROM silver_lines WHERE Distributor_ID IS NOT NULL GROUP BY 1
"""
    ),
    "monthly_volume": _with(
        "SELECT Year, Month, printf('%04d-%02d', Year, Month) AS Period, sum(Volume_Liters) AS Volume_Liters FROM silver_lines GROUP BY 1, 2"
    ),
    "sku_volume_share": _with(
        """
SELECT SKU_ID, sum(Volume_Liters) AS Volume_Liters, 100.0 * sum(Volume_Liters) / sum(sum(Volume_Liters)) OVER () AS pct
FROM silver_lines WHERE SKU_ID IS NOT NULL GROUP BY 1
"""
    ),
    "province_volume_share": _with(
        f"""
SELECT Province, sum(Volume_Liters) AS Volume_Liters, 100.0 * sum(Volume_Liters) / sum(sum(Volume_Liters)) OVER () AS pct
FROM (SELECT {_PROVINCE.format(d='Distributor_ID')} AS Province, Volume_Liters FROM silver_lines) WHERE Province IS NOT NULL GROUP BY 1
"""
    ),
    "seasonality_matrix": _with(
        "SELECT Month, Distributor_ID, avg(Seasonality_Score) AS avg_score FROM silver_seasonality GROUP BY 1, 2"
    ),
    "avg_holidays_by_month": _with("SELECT Month, avg(Holiday_Count) AS avg_holiday_count FROM holidays_per_month GROUP BY 1"),
    "outlet_month_stats": _extra(
        """
, om AS (SELECT Outlet_ID, Year, Month, sum(Volume_Liters) AS m FROM silver_lines GROUP BY 1, 2, 3)
SELECT Outlet_ID, avg(m) AS mean_vol, max(m) AS max_vol, stddev_samp(m) AS std_vol, CAST(count(*) AS BIGINT) AS n_months,
       stddev_samp(m) / (avg(m) + 1e-6) AS cv, max(m) / (avg(m) + 1e-6) AS ceiling_ratio
FROM om GROUP BY Outlet_ID
"""
    ),
    "distributor_volume_stats": _with(
        """
SELECT Distributor_ID, sum(Volume_Liters) AS sum_volume, avg(Volume_Liters) AS mean_volume, stddev_samp(Volume_Liters) AS std_volume
FROM silver_lines GROUP BY 1 ORDER BY sum_volume DESC
"""
    ),
    "province_month_volume": _with(
        f"""
SELECT Province, Month, sum(Volume_Liters) AS Volume_Liters
FROM (SELECT {_PROVINCE.format(d='Distributor_ID')} AS Province, Month, Volume_Liters FROM silver_lines)
WHERE Province IS NOT NULL GROUP BY 1, 2
"""
    ),
    "outlet_month_volume": _with(
        """
SELECT Outlet_ID, Year, Month, sum(Volume_Liters) AS Volume_Liters, sum(Total_Bill_Value) AS Total_Bill_Value,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT SKU_ID) AS BIGINT) AS n_skus
FROM silver_lines GROUP BY 1, 2, 3
"""
    ),
    "monthly_active_outlets": _with(
        """
SELECT Year, Month, CAST(count(DISTINCT Outlet_ID) AS BIGINT) AS n_outlets, CAST(count(*) AS BIGINT) AS n_lines,
       sum(Volume_Liters) AS Volume_Liters FROM silver_lines GROUP BY 1, 2
"""
    ),
    "sku_month_volume": _with(
        """
SELECT SKU_ID, Year, Month, sum(Volume_Liters) AS Volume_Liters, CAST(count(DISTINCT Outlet_ID) AS BIGINT) AS n_outlets
FROM silver_lines GROUP BY 1, 2, 3
"""
    ),
    "distributor_season_volume": _with(
        """
SELECT l.Distributor_ID, l.Year, l.Month, l.Volume_Liters, l.n_lines, s.Seasonality_Score FROM
  (SELECT Distributor_ID, Year, Month, sum(Volume_Liters) AS Volume_Liters, CAST(count(*) AS BIGINT) AS n_lines
   FROM silver_lines GROUP BY 1, 2, 3) l
LEFT JOIN (SELECT Distributor_ID, Year, Month, avg(Seasonality_Score) AS Seasonality_Score FROM silver_seasonality GROUP BY 1, 2, 3) s
  ON l.Distributor_ID = s.Distributor_ID AND l.Year = s.Year AND l.Month = s.Month
"""
    ),
    "volume_histogram": _hist("SELECT Volume_Liters AS x FROM silver_lines", 60),
    "log_volume_histogram": _hist("SELECT ln(1 + Volume_Liters) AS x FROM silver_lines", 60),
    "cooler_count_histogram": _hist("SELECT Cooler_Count AS x FROM silver_outlets", 10),
    "ceiling_ratio_histogram": _hist(
        """SELECT least(greatest(max(m) / (avg(m) + 1e-6), 0), 5) AS x
           FROM (SELECT Outlet_ID, Year, Month, sum(Volume_Liters) AS m FROM silver_lines GROUP BY 1, 2, 3) GROUP BY Outlet_ID""",
        60,
    ),
    "active_months_histogram": _hist(
        "SELECT count(*) AS x FROM (SELECT DISTINCT Outlet_ID, Year, Month FROM silver_lines) GROUP BY Outlet_ID", 30
    ),
    "potential_histogram": _hist("SELECT Maximum_Monthly_Liters AS x FROM scores", 80, gold=True),
    "peer_uplift_histogram": _hist(
        "SELECT Maximum_Monthly_Liters - potential_before_peer AS x FROM scores WHERE Maximum_Monthly_Liters - potential_before_peer > 0.01",
        60,
        gold=True,
    ),
    "cooler_box_by_size": _box("silver_outlets", "Outlet_Size", "Cooler_Count"),
    "volume_box_by_distributor": _box("silver_lines", "Distributor_ID", "Volume_Liters"),
    "potential_box_by_type": _box("scores", "Outlet_Type", "Maximum_Monthly_Liters", gold=True),
    "poi_outlet_counts": _extra(_POI_CTES + _poi_counts("SELECT Outlet_ID, Latitude, Longitude FROM silver_coordinates") + "SELECT * FROM poi_counts"),
    "poi_counts_first_outlets": _extra(
        _POI_CTES
        + _poi_counts("SELECT Outlet_ID, Latitude, Longitude FROM silver_coordinates ORDER BY Outlet_ID, Latitude, Longitude LIMIT 200")
        + "SELECT * FROM poi_counts"
    ),
    "gold_with_poi_counts": _extra(
        _POI_CTES
        + _poi_counts("SELECT Outlet_ID, Latitude, Longitude FROM silver_coordinates")
        + """
SELECT b.Outlet_ID, b.Maximum_Monthly_Liters, max(poi_schools) AS poi_schools, max(poi_hospitals) AS poi_hospitals,
       max(poi_bus_stops) AS poi_bus_stops, max(poi_fuel) AS poi_fuel, max(poi_worship) AS poi_worship,
       max(poi_markets) AS poi_markets, max(poi_tourism) AS poi_tourism
FROM best b LEFT JOIN poi_counts pc ON b.Outlet_ID = pc.Outlet_ID GROUP BY b.Outlet_ID, b.Maximum_Monthly_Liters
""",
        gold=True,
    ),
}

# The streaming jobs end in the same tables as their batch counterparts.
REFERENCE_SQL["stream_clean_transactions"] = REFERENCE_SQL["silver_transactions"]
REFERENCE_SQL["stream_high_frequency_alerts"] = REFERENCE_SQL["high_frequency_review"]
REFERENCE_SQL["stream_outlet_month_volume"] = _with(
    """
SELECT Outlet_ID, Year, Month, sum(Volume_Liters) AS Volume_Liters, CAST(count(*) AS BIGINT) AS n_lines
FROM silver_lines GROUP BY 1, 2, 3
"""
)

REFERENCE_SQL["distributor_flagged_lines"] = _with(
    """
SELECT Distributor_ID, Year, Month, CAST(count(*) AS BIGINT) AS n_lines, sum(Volume_Liters) AS Volume_Liters
FROM silver_lines WHERE Distributor_ID NOT IN (SELECT Distributor_ID FROM silver_seasonality) GROUP BY 1, 2, 3
"""
)
REFERENCE_SQL["outlet_yoy_volume"] = _extra(
    """
, om AS (SELECT Outlet_ID, Year, Month, sum(Volume_Liters) AS Volume_Liters FROM silver_lines GROUP BY 1, 2, 3)
SELECT a.Outlet_ID, a.Year, a.Month, a.Volume_Liters, b.Volume_Liters AS prev_year_volume,
       a.Volume_Liters - b.Volume_Liters AS yoy_change
FROM om a LEFT JOIN om b ON a.Outlet_ID = b.Outlet_ID AND a.Month = b.Month AND a.Year = b.Year + 1
"""
)
REFERENCE_SQL["missing_parents"] = " UNION ALL ".join(
    f"""
SELECT '{child}' AS child, '{key}' AS key, '{parent}' AS parent, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_values
FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} IS NOT DISTINCT FROM c.{key})"""
    for child, key, parent in (
        ("txn_history", "Outlet_ID", "outlet_master"),
        ("txn_history", "Distributor_ID", "dist_seasonality"),
        ("outlet_coords", "Outlet_ID", "outlet_master"),
        ("submission_template", "Outlet_ID", "outlet_master"),
    )
)
REFERENCE_SQL["orphan_keys"] = " UNION ALL ".join(
    f"""
SELECT '{child}.{key}' AS child, '{parent}.{key}' AS parent, {key} AS orphan_value, CAST(count(*) AS BIGINT) AS n_rows
FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} IS NOT DISTINCT FROM c.{key}) GROUP BY {key}"""
    for child, key, parent in (
        ("txn_history", "Outlet_ID", "outlet_master"),
        ("txn_history", "Distributor_ID", "dist_seasonality"),
        ("outlet_master", "Outlet_ID", "outlet_coords"),
        ("outlet_coords", "Outlet_ID", "outlet_master"),
        ("submission_template", "Outlet_ID", "outlet_master"),
    )
)
_FLAGS = {
    "bad_distributor_id_format": "r_dfmt",
    "bad_outlet_id_format": "r_ofmt",
    "distributor_not_in_seasonality": "NOT EXISTS (SELECT 1 FROM silver_seasonality s WHERE s.Distributor_ID = c.Distributor_ID)",
    "exact_copy_duplicate": "before + k > 1",
    "month_out_of_range": "r_month",
    "non_positive_bill_value": "r_bill",
    "non_positive_volume": "r_vol",
    "null_mandatory_field": "r_null",
    "outlet_id_not_in_master": "NOT EXISTS (SELECT 1 FROM silver_outlets o WHERE o.Outlet_ID = c.Outlet_ID)",
    "year_out_of_range": "r_year",
}
REFERENCE_SQL["flagged_transactions"] = _with(
    f"""
, c AS (SELECT *, unnest(generate_series(1, copies)) AS k FROM g_rules)
SELECT {TXN}, list_filter([{', '.join(f"CASE WHEN {test} THEN '{reason}' END" for reason, test in _FLAGS.items())}],
                          lambda x: x IS NOT NULL) AS flags
FROM c
"""
)
REFERENCE_SQL["rejected_rows_csv"] = _with(
    """
, rejected AS (
  SELECT * FROM transaction_rejects UNION ALL BY NAME SELECT * FROM outlet_rejects
  UNION ALL BY NAME SELECT * FROM coordinate_rejects UNION ALL BY NAME SELECT * FROM seasonality_rejects)
SELECT Outlet_ID, Year, Month, Distributor_ID, SKU_ID, Volume_Liters, Total_Bill_Value, Outlet_Size, Cooler_Count,
       Outlet_Type, Latitude, Longitude, Seasonality_Index, __reject_reason__, __source_dataset__
FROM rejected
"""
)
REFERENCE_SQL["sku_recommendations"] = _with(
    """
, sku_month AS (SELECT Outlet_ID, SKU_ID, Year, Month, sum(Volume_Liters) AS liters FROM silver_lines GROUP BY ALL),
bought AS (
  SELECT m.Outlet_ID, SKU_ID, Outlet_Type, Outlet_Size, avg(liters) AS liters
  FROM sku_month m JOIN silver_outlets o ON m.Outlet_ID = o.Outlet_ID GROUP BY ALL),
peers AS (SELECT DISTINCT Outlet_ID, Outlet_Type, Outlet_Size FROM bought),
n_peers AS (SELECT Outlet_Type, Outlet_Size, count(*) AS n FROM peers GROUP BY ALL),
common AS (
  SELECT Outlet_Type, Outlet_Size, SKU_ID, count(*) / any_value(n) AS peer_share, median(liters) AS expected_liters
  FROM bought JOIN n_peers USING (Outlet_Type, Outlet_Size) GROUP BY ALL HAVING 2 * count(*) > any_value(n))
SELECT p.Outlet_ID, c.SKU_ID, c.peer_share, c.expected_liters
FROM peers p JOIN common c USING (Outlet_Type, Outlet_Size)
WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.Outlet_ID = p.Outlet_ID AND b.SKU_ID = c.SKU_ID)
"""
)
REFERENCE_SQL["volume_error_impact"] = f"""
WITH suspects AS MATERIALIZED (
  {_with("""
  , priced AS (SELECT *, Total_Bill_Value / Volume_Liters AS price FROM silver_lines),
  medians AS (SELECT SKU_ID, Year, median(price) AS median_price FROM priced GROUP BY ALL)
  SELECT p.* FROM priced p JOIN medians m ON p.SKU_ID = m.SKU_ID AND p.Year = m.Year
  WHERE price < median_price / 10 OR price > median_price * 10""")}),
before AS ({_with("SELECT * FROM predictions", gold=True)}),
kept_lines AS (SELECT * FROM txn_history t WHERE NOT EXISTS (
  SELECT 1 FROM suspects s WHERE (s.Outlet_ID, s.Year, s.Month, s.Distributor_ID, s.SKU_ID, s.Volume_Liters, s.Total_Bill_Value)
    = (t.Outlet_ID, t.Year, t.Month, t.Distributor_ID, t.SKU_ID, t.Volume_Liters, t.Total_Bill_Value))),
after AS ({_with("SELECT * FROM predictions", gold=True).replace("txn_history", "kept_lines")})
SELECT s.Outlet_ID, CAST(count(*) AS BIGINT) AS n_suspect_lines, any_value(b.Maximum_Monthly_Liters) AS predicted_liters,
       any_value(a.Maximum_Monthly_Liters) AS corrected_liters
FROM suspects s LEFT JOIN before b ON s.Outlet_ID = b.Outlet_ID LEFT JOIN after a ON s.Outlet_ID = a.Outlet_ID
GROUP BY s.Outlet_ID
"""
