-- uses: zonal_series, zonal_series_yearly
-- The twelve report measures over seasonal rows and yearly rows (season 0).
SELECT aoi_id, year, season,
       area_m2_sum / 1e4 AS area_ha,
       agbp_mean AS agbp_kg_ha,
       agbp_mean * (area_m2_sum / 1e4) / 1e6 AS agbp_kton,
       agbp_p95 * (area_m2_sum / 1e4) / 1e6 AS agbp_attainable_kton,
       agbp_p95 * (area_m2_sum / 1e4) / 1e6 - agbp_mean * (area_m2_sum / 1e4) / 1e6 AS agbp_gap_kton,
       et_mean AS et_mm,
       et_mean / 1e3 * (area_m2_sum / 1e4) * 1e4 / 1e6 AS et_mcm,
       et0_mean AS et0_mm,
       p_mean AS p_mm,
       wp_mean AS wp_kg_m3,
       wp_p95 AS wp_attainable_kg_m3,
       et_mean / 1e3 * (area_m2_sum / 1e4) * 1e4 / 1e6
         - agbp_mean * (area_m2_sum / 1e4) / 1e6 / nullif(wp_p95, 0) AS et_savings_mcm
FROM (SELECT aoi_id, year, season, area_m2_sum, agbp_mean, agbp_p95, wp_mean, wp_p95, et_mean, p_mean, et0_mean
      FROM zonal_series
      UNION ALL
      SELECT aoi_id, year, 0, area_m2_sum, agbp_mean, agbp_p95, wp_mean, wp_p95, et_mean, p_mean, et0_mean
      FROM zonal_series_yearly)
