-- uses: zone_toll_shares
SELECT (row_number() OVER (ORDER BY pct_tolled DESC, trips DESC, zone_id))::INTEGER AS rank_no, * EXCLUDE (zone_class)
FROM zone_toll_shares
QUALIFY rank_no <= 80
