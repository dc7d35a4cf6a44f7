SELECT * FROM enriched_by_key
