SELECT * FROM enriched WHERE mechanic IN ('Процентная скидка', 'N+1')
