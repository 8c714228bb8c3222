SELECT *, CAST(year(signed_at) AS INTEGER) AS deal_year, CAST(month(signed_at) AS INTEGER) AS deal_month FROM deals
