WITH named AS (
    SELECT file_key, size_bytes, regexp_extract(file_key, '[^/]*$') AS base,
           if(regexp_matches(base, '_.*\.parquet$'), split_part(base, '_', 1), NULL) AS ticker,
           base[length(ticker) + 2 : -9] AS span
    FROM stage_objects
), spelled AS (
    SELECT *, CASE
        WHEN regexp_full_match(span, '\d{4}-\d\d-\d\d_\d{4}-\d\d-\d\d')
            THEN {kind: 'date_ranged', a: try_cast(span[:10] AS DATE),
                  b: try_cast(span[12:] AS DATE)}
        WHEN regexp_full_match(span, '\d{4}_\d\d')
            THEN {kind: 'monthly', a: try_strptime(span, '%Y_%m')::DATE,
                  b: last_day(try_strptime(span, '%Y_%m'))}
        WHEN regexp_full_match(span, '\d{4}(_\d{4})?')
            THEN {kind: if(length(span) = 4, 'yearly', 'per_ticker'),
                  a: (span[:4] || '-01-01')::DATE, b: (span[-4:] || '-12-31')::DATE}
        END AS found
    FROM named
)
SELECT file_key, size_bytes, ticker, if(found.a <= found.b, found.kind, 'other') AS layout,
       if(found.a <= found.b, found.a, NULL) AS period_start,
       if(found.a <= found.b, found.b, NULL) AS period_end
FROM spelled
