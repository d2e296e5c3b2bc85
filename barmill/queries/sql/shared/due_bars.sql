SELECT b.*
FROM newest_served b JOIN planned_ranges p USING (ticker)
WHERE b.trade_date BETWEEN p.start_date AND p.end_date
