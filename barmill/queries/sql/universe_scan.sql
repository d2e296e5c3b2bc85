SELECT ticker_symbol AS ticker FROM companies ORDER BY ticker
