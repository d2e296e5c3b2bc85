SELECT sector, count(*) AS ticker_count,
       row_number() OVER (ORDER BY count(*) DESC, sector NULLS LAST)::INTEGER AS sector_rank
FROM companies
GROUP BY sector
