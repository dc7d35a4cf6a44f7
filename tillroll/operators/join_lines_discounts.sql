SELECT * FROM joined
