-- uses: zone_toll_shares
SELECT zone_id AS locationid, zone_class AS set_name FROM zone_toll_shares WHERE pct_tolled > 0.05
