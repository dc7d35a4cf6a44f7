SELECT promo_name, sales, share FROM shares
