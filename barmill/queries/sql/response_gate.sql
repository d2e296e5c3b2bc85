SELECT response_id, ticker, outcome,
       if(outcome = 'ok', json_array_length(document, '$.results'), 0)::INTEGER AS n_results
FROM triaged_responses
