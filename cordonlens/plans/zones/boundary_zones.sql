SELECT DISTINCT locationid FROM zone_sets WHERE set_name = 'boundary'
