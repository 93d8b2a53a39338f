-- Features whose attrs['crop'] equals 'maize' after trimming, ignoring case.
SELECT feature_id, aoi_id, attrs['crop'] AS attr_value
FROM aoi_shapes
WHERE attrs['crop'] IS NOT NULL AND lower(trim(attrs['crop'])) = 'maize'
