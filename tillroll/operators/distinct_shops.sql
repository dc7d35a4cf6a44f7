SELECT DISTINCT shop FROM enriched
