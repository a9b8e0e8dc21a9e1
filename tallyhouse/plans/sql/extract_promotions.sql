SELECT * FROM now_promotion WHERE promotion_year >= 2014 OR promotion_year IS NULL
